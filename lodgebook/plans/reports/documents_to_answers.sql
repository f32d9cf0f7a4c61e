-- uses: load_collections_and_graph, all_matches
WITH arrivals AS (SELECT year(arrival_date)::INT AS year, doc_key, room_id FROM load_guest_documents),
years AS (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM arrivals)
SELECT 'arrivals' AS question, year, NULL::BIGINT AS subject_id, count(doc_key) AS answer
FROM years LEFT JOIN arrivals USING (year)
GROUP BY year
UNION ALL
SELECT 'arrivals_by_room', year, room_id, count(*)
FROM arrivals
WHERE year IS NOT NULL AND room_id IS NOT NULL
GROUP BY year, room_id
QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, room_id) <= 10
UNION ALL
SELECT 'luxury_rooms', NULL, NULL, count(*)
FROM all_matches JOIN load_room_documents ON owner = file_id || '/' || item_pos
WHERE request = 'luxury' AND source = 'incoming'
UNION ALL
SELECT 'top_spender', NULL, client_id, coalesce(sum(duration::BIGINT * cost), 0)::BIGINT AS total
FROM load_collections_and_graph
GROUP BY client_id
QUALIFY row_number() OVER (ORDER BY total DESC, client_id) = 1
