-- uses: bookings
SELECT room_id, check_in, check_out, strftime(check_in, '%d/%m/%Y') || '-' || strftime(check_out, '%d/%m/%Y') AS period,
       list(DISTINCT client_id ORDER BY client_id) AS client_ids, count(*) AS bookings,
       arg_min(client_id, seq) AS holder_id
FROM bookings
WHERE client_id IS NOT NULL AND room_id IS NOT NULL
GROUP BY room_id, check_in, check_out, day_out
HAVING count(DISTINCT client_id) > 1
