-- uses: arrivals_by_year
WITH ranked AS (
    SELECT year(arrival_date) AS year, room_id, count(*) AS room_count,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, room_id)::INT AS room_rank
    FROM registrations
    WHERE room_id IS NOT NULL
    GROUP BY year, room_id
)
SELECT years.year, doc_count AS year_count, room_id, room_count, room_rank,
       (SELECT coalesce(sum(room_count), 0) FROM ranked WHERE year = years.year AND room_rank > 10)::BIGINT
           AS other_count
FROM arrivals_by_year AS years LEFT JOIN ranked AS top ON top.year = years.year AND room_rank <= 10
