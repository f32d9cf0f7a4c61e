-- uses: stay_links
WITH RECURSIVE scores AS (
    SELECT 0 AS iteration, label, vertex_id, count(*) AS degree, 1::DOUBLE AS score FROM stay_links GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, other_label, other_id, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN stay_links USING (label, vertex_id)
    WHERE iteration < 20
    GROUP BY iteration, other_label, other_id
)
SELECT vertex_id AS room_id, degree, score FROM scores WHERE iteration = 20 AND label = 'Room'
