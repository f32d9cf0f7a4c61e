-- uses: stayed_rows
SELECT row_number() OVER (ORDER BY client_id NULLS LAST, seq) - 1 AS id, client_id, room_id, check_in, check_out,
       doc_key
FROM stayed_rows
