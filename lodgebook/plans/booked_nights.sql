-- One row for each night of each booking, up to the end of the year 9999.
-- uses: bookings
SELECT doc_key, seq, client_id, room_id, room_exists,
       check_in + unnest(range(least(duration_days, DATE '9999-12-31' - check_in + 1)))::INT AS night
FROM bookings
