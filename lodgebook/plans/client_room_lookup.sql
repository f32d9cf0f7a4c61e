-- uses: first_rooms
SELECT registrations.doc_key, client_id, room_id, first_rooms.doc_key AS room_key, price_per_day
FROM registrations JOIN first_rooms USING (room_id)
