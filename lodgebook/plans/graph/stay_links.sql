-- Each stay as a link in both directions.
-- uses: priced_stays
SELECT 'Client' AS label, client_id AS vertex_id, 'Room' AS other_label, room_id AS other_id FROM priced_stays
UNION ALL
SELECT 'Room', room_id, 'Client', client_id FROM priced_stays
