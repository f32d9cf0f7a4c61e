-- uses: envelopes
SELECT seq, guest_feed.sent_at, doc_key, envelope_id, client_id, last_name, given_names, birth_date, sex, birth_place,
       id_document, id_number, issue_date, issuer_code, issuer, address, arrival_date, duration_days, services, room_id
FROM guest_feed JOIN envelopes ON collection = 'client' AND source_id = seq
WHERE reason IS NULL
