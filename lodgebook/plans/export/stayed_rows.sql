-- The stayed table before the null check.
SELECT doc_key, seq, client_id, room_id, duration_days, arrival_date AS check_in,
       CASE WHEN duration_days BETWEEN DATE '0001-01-01' - arrival_date AND DATE '9999-12-31' - arrival_date
            THEN arrival_date + duration_days END AS check_out
FROM registrations
WHERE room_id IN (SELECT room_id FROM rooms)
