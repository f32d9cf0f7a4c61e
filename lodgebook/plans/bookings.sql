-- The registrations that hold at least one night, with their days as numbers. A date beyond the year 9999 is null.
SELECT *, arrival_date AS check_in,
       CASE WHEN duration_days <= DATE '9999-12-31' - arrival_date THEN arrival_date + duration_days END AS check_out,
       (arrival_date - DATE '1970-01-01')::BIGINT AS day_in, day_in + duration_days AS day_out,
       coalesce(room_id IN (SELECT room_id FROM rooms), false) AS room_exists
FROM registrations
WHERE duration_days > 0 AND arrival_date IS NOT NULL
