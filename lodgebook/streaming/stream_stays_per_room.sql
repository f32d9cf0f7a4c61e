-- uses: stayed_rows
SELECT room_id, count(*) AS total_stayed, min(check_in) AS first_check_in,
       arg_max_null(check_out, (check_in - DATE '1970-01-01')::BIGINT + duration_days) AS last_check_out
FROM stayed_rows
WHERE client_id IS NOT NULL AND check_in IS NOT NULL AND duration_days IS NOT NULL
GROUP BY room_id
