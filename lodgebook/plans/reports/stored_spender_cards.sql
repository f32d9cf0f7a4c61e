-- uses: phrase_match, client_vertices
WITH stays AS (
    SELECT priced_stays.*, first_rooms.doc_key AS room_key FROM priced_stays JOIN first_rooms USING (room_id)
),
found AS (SELECT * FROM phrase_match JOIN search_requests USING (request_id)),
selected AS (
    SELECT NULL AS request_id, client_id, stay_cost FROM stays
    UNION ALL
    SELECT request_id, client_id, stay_cost FROM stays JOIN found USING (doc_key) WHERE field_name != 'description'
    UNION ALL
    SELECT request_id, client_id, stay_cost FROM stays JOIN found ON found.doc_key = room_key AND field_name = 'description'
),
winners AS (
    SELECT request_id, client_id, coalesce(sum(stay_cost), 0)::BIGINT AS total_cost
    FROM selected
    GROUP BY request_id, client_id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_cost DESC, client_id) = 1
)
SELECT * EXCLUDE (degree) FROM winners JOIN client_vertices USING (client_id)
