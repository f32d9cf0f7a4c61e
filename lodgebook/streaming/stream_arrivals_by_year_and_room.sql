-- uses: latest_envelopes
SELECT year(arrival_date)::INT AS year, room_id, count(*) AS room_count,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_count
FROM latest_envelopes
WHERE collection = 'client' AND arrival_date IS NOT NULL
GROUP BY year, room_id
