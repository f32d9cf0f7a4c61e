-- uses: priced_stays, luxury_documents
SELECT year, room_id IN (SELECT room_id FROM first_rooms JOIN luxury_documents USING (doc_key)) AS is_luxury,
       count(*) AS stays, count(DISTINCT client_id) AS guests, count(DISTINCT room_id) AS rooms_used,
       coalesce(sum(duration_days), 0)::BIGINT AS nights, coalesce(sum(stay_cost), 0)::BIGINT AS revenue
FROM priced_stays
WHERE year IS NOT NULL
GROUP BY ALL
