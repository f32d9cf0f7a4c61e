-- uses: csv_stayed
SELECT room_id, count(*) AS total_stayed FROM csv_stayed GROUP BY room_id
