-- uses: latest_envelopes
SELECT room_id, count(*) AS total_stayed
FROM latest_envelopes
WHERE collection = 'client' AND client_id IS NOT NULL
  AND duration_days BETWEEN DATE '0001-01-01' - arrival_date AND DATE '9999-12-31' - arrival_date
  AND room_id IN (SELECT room_id FROM latest_envelopes WHERE collection = 'room')
GROUP BY room_id
