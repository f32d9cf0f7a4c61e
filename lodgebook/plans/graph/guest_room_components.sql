-- uses: stay_links
WITH RECURSIVE named (label, vertex_id, component_id) USING KEY (label, vertex_id) AS (
    SELECT label, vertex_id, min(CASE label WHEN 'Room' THEN vertex_id ELSE other_id END) FROM stay_links GROUP BY ALL
    UNION ALL
    SELECT other_label, other_id, min(named.component_id)
    FROM named
    JOIN stay_links USING (label, vertex_id)
    JOIN recurring.named AS known ON known.label = other_label AND known.vertex_id = other_id
    WHERE named.component_id < known.component_id
    GROUP BY other_label, other_id
)
SELECT *, count(*) FILTER (WHERE label = 'Client') OVER component AS component_guests,
       count(*) FILTER (WHERE label = 'Room') OVER component AS component_rooms
FROM named
WINDOW component AS (PARTITION BY component_id)
