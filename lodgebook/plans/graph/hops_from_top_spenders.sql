-- uses: stay_links, client_spend
WITH RECURSIVE reached (label, vertex_id, hops, via_id) USING KEY (label, vertex_id) AS (
    SELECT 'Client', client_id, 0, NULL::BIGINT FROM client_spend WHERE spend_rank <= 10
    UNION ALL
    SELECT other_label, other_id, min(reached.hops) + 1, min(reached.vertex_id)
    FROM reached
    JOIN stay_links USING (label, vertex_id)
    ANTI JOIN recurring.reached AS known ON known.label = other_label AND known.vertex_id = other_id
    GROUP BY other_label, other_id
)
SELECT * FROM reached
