-- uses: load_guest_documents
SELECT doc_key, 'kept' AS outcome, envelope_id, client_id, card.last_name, arrival_date, duration_days, services,
       room_id
FROM registrations ANTI JOIN load_guest_documents USING (doc_key)
UNION ALL
SELECT doc_key, CASE WHEN doc_key IN (SELECT doc_key FROM registrations) THEN 'replaced' ELSE 'inserted' END,
       envelope_id, client_id, last_name, arrival_date, duration_days, services, room_id
FROM load_guest_documents
