-- uses: load_guest_documents, load_room_documents
SELECT guest.doc_key, client_id, room_id, duration_days AS duration, price_per_day AS cost
FROM load_guest_documents AS guest JOIN load_room_documents USING (room_id)
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY guest.doc_key ORDER BY file_id, item_pos) = 1
