-- uses: csv_stayed
WITH records AS (SELECT folder, integers[1] AS id, integers[3] AS price FROM csv_lines WHERE number > 1)
SELECT room_id, year(check_in)::INT AS year, count(*) AS stays, count(DISTINCT client_id) AS guests,
       count(DISTINCT client_id) FILTER (WHERE client_id IN (SELECT id FROM records WHERE folder = 'clients'))
           AS known_guests,
       sum(check_out - check_in)::BIGINT AS nights,
       (sum(check_out - check_in) * (SELECT min(price) FROM records WHERE folder = 'rooms' AND id = room_id))::BIGINT
           AS revenue
FROM (SELECT DISTINCT * FROM csv_stayed WHERE COLUMNS(*) IS NOT NULL)
GROUP BY room_id, year
