-- uses: csv_stayed
WITH sides AS (
    SELECT integers[1] AS client_id, integers[6] AS room_id, dates[3] AS check_in,
           dates[3] + integers[4]::INT AS check_out, true AS implied
    FROM csv_lines
    WHERE folder = 'clients' AND number > 1
      AND integers[6] IN (SELECT integers[1] FROM csv_lines WHERE folder = 'rooms' AND number > 1)
    UNION ALL
    SELECT client_id, room_id, check_in, check_out, false FROM csv_stayed
)
SELECT client_id, room_id, check_in, check_out,
       count(*) FILTER (WHERE implied) AS expected_count, count(*) FILTER (WHERE NOT implied) AS found_count
FROM sides
GROUP BY ALL
HAVING expected_count != found_count
