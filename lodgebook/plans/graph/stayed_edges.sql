-- uses: priced_stays
SELECT doc_key, client_id, room_id, duration_days AS duration FROM priced_stays
