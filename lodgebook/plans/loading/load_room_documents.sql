-- uses: latest_envelopes
SELECT doc_key, source_id AS file_id, item_pos, room_id, description, price_per_day, versions
FROM latest_envelopes
WHERE collection = 'room'
