-- uses: client_vertices
SELECT doc_key, client_id, last_name, given_names, duration_days AS duration, room_id, price_per_day AS cost, stay_cost
FROM priced_stays JOIN client_vertices USING (client_id)
