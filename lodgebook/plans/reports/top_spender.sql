-- uses: client_spend, client_vertices
SELECT client_id, total_cost, client_vertices.* EXCLUDE (client_id, degree)
FROM client_spend JOIN client_vertices USING (client_id)
WHERE spend_rank = 1
