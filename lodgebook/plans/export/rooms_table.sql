SELECT room_id AS id, description, price_per_day
FROM rooms
WHERE room_id IS NOT NULL AND description IS NOT NULL AND price_per_day IS NOT NULL
