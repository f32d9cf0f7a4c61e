-- uses: first_rooms, luxury_documents
WITH holds AS (SELECT room_id, arrival_date, duration_days FROM registrations WHERE duration_days > 0)
SELECT room_id, price_per_day, 7 * price_per_day::BIGINT AS quote,
       (SELECT min(arrival_date) FROM holds WHERE room_id = room.room_id AND arrival_date >= '2024-07-08')
           AS next_arrival
FROM first_rooms AS room JOIN luxury_documents USING (doc_key)
WHERE NOT EXISTS (
    SELECT * FROM holds
    WHERE room_id = room.room_id AND arrival_date < '2024-07-08' AND duration_days > DATE '2024-07-01' - arrival_date
)
