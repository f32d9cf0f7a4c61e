-- uses: client_vertices, room_vertices, stayed_edges
SELECT 'Client' AS label, client_id::VARCHAR AS element_id, client_id, NULL::BIGINT AS room_id, arrival_date,
       NULL::INT AS cost, NULL::INT AS duration
FROM client_vertices
UNION ALL
SELECT 'Room', room_id::VARCHAR, NULL, room_id, NULL, cost, NULL FROM room_vertices
UNION ALL
SELECT 'STAYED', doc_key, client_id, room_id, NULL, NULL, duration FROM stayed_edges
