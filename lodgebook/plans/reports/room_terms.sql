WITH ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, room_id)::INT AS room_rank, room_id, count(*) AS room_count
    FROM registrations
    WHERE room_id IS NOT NULL
    GROUP BY room_id
)
SELECT *, (SELECT coalesce(sum(room_count), 0) FROM ranked WHERE room_rank > 10)::BIGINT AS other_count
FROM ranked
WHERE room_rank <= 10
