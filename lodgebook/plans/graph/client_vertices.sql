-- uses: priced_stays
SELECT client_id, arrival_date, card.*, count(*) OVER (PARTITION BY client_id) AS degree
FROM priced_stays
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq DESC) = 1
