-- uses: stayed_rows
SELECT row_number() OVER (ORDER BY client_id, seq) - 1 AS id, client_id, room_id, check_in, check_out
FROM stayed_rows
WHERE client_id IS NOT NULL AND check_out IS NOT NULL
