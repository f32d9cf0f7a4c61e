-- uses: arrivals_by_year_and_room, luxury_documents, client_spend
SELECT 'arrivals' AS question, year, NULL::BIGINT AS subject_id, doc_count AS answer FROM arrivals_by_year
UNION ALL
SELECT 'arrivals_by_room', year, room_id, room_count FROM arrivals_by_year_and_room WHERE room_id IS NOT NULL
UNION ALL
SELECT 'luxury_rooms', NULL, NULL, count(*) FROM luxury_documents
UNION ALL
SELECT 'top_spender', NULL, client_id, total_cost FROM client_spend WHERE spend_rank = 1
