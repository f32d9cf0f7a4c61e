-- uses: latest_envelopes
SELECT doc_key, source_id AS seq, client_id, last_name, arrival_date, duration_days, services, room_id, versions
FROM latest_envelopes
WHERE collection = 'client'
