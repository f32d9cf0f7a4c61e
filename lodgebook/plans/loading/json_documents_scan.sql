-- uses: envelopes
SELECT source_id AS file_id, item_pos, sent_at, doc_key, room_id, description, price_per_day
FROM envelopes
WHERE collection = 'room' AND reason IS NULL
