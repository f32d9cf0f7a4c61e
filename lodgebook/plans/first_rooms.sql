-- Each room id with its first document.
SELECT * FROM rooms
WHERE room_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY seq) = 1
