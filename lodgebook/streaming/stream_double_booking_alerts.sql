-- uses: booked_nights
SELECT room_id, night, count(DISTINCT client_id) AS guests, count(*) AS bookings, arg_min(doc_key, seq) AS holder_key
FROM booked_nights
WHERE client_id IS NOT NULL AND room_id IS NOT NULL
GROUP BY room_id, night
HAVING guests > 1
