-- uses: priced_stays
SELECT room_id, price_per_day AS cost, count(*) AS degree FROM priced_stays GROUP BY ALL
