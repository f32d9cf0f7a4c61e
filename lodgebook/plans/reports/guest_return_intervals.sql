-- uses: bookings
SELECT doc_key, client_id, row_number() OVER history AS stay_number,
       (day_in - max(day_out) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT AS days_away,
       room_id = lag(room_id) OVER history AS same_room
FROM bookings
WHERE client_id IS NOT NULL AND room_exists
WINDOW history AS (PARTITION BY client_id ORDER BY check_in, seq)
