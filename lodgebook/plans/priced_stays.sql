-- The registrations that name a guest and an existing room, with their cost.
-- uses: first_rooms
SELECT registrations.*, year(arrival_date)::INT AS year, price_per_day,
       duration_days::BIGINT * price_per_day AS stay_cost
FROM registrations JOIN first_rooms USING (room_id)
WHERE client_id IS NOT NULL
