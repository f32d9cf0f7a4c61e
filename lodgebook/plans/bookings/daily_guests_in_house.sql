-- uses: booked_nights
WITH stays AS (SELECT * FROM bookings WHERE room_exists),
days AS (
    SELECT unnest(generate_series(min(check_in), max(coalesce(check_out, DATE '9999-12-31')), INTERVAL 1 DAY))::DATE AS day
    FROM stays
)
SELECT day, (SELECT count(*) FROM stays WHERE check_in = day) AS arrivals,
       (SELECT count(*) FROM stays WHERE check_out = day) AS departures,
       count(night) AS in_house, count(DISTINCT room_id) AS occupied_rooms
FROM days LEFT JOIN booked_nights ON night = day AND room_exists
GROUP BY day
