-- uses: priced_stays
WITH stays AS (
    SELECT *, coalesce(sum(stay_cost) OVER (PARTITION BY year, client_id, room_id), 0) AS room_cost
    FROM priced_stays
    WHERE year IS NOT NULL
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY coalesce(sum(stay_cost), 0) DESC, client_id)::INT
       AS spend_rank,
       client_id, arg_max_null(card.last_name, seq) AS last_name, count(*) AS stays,
       coalesce(sum(stay_cost), 0)::BIGINT AS total_cost,
       first(room_id ORDER BY room_cost DESC, room_id) AS main_room_id
FROM stays
GROUP BY year, client_id
QUALIFY spend_rank <= 10
