SELECT room_id, count(*) AS total_stayed, count(DISTINCT client_id) AS guests,
       coalesce(sum(duration_days), 0)::BIGINT AS nights,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM registrations
WHERE room_id IN (SELECT room_id FROM rooms)
GROUP BY room_id
