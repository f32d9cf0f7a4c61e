-- The records of the archived folder stayed.
-- uses: csv_lines
SELECT integers[1] AS id, integers[2] AS client_id, integers[3] AS room_id, dates[4] AS check_in, dates[5] AS check_out
FROM csv_lines
WHERE folder = 'stayed' AND number > 1
