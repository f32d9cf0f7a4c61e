-- uses: latest_envelopes
SELECT doc_key, source_id AS seq, envelope_id, client_id, last_name, given_names, birth_date, sex, birth_place,
       id_document, id_number, issue_date, issuer_code, issuer, address, arrival_date, duration_days, services, room_id
FROM latest_envelopes
WHERE collection = 'client'
