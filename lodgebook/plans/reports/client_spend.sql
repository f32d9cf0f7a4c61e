-- uses: priced_stays
SELECT client_id, count(*) AS stays, coalesce(sum(stay_cost), 0)::BIGINT AS total_cost,
       row_number() OVER ranking AS spend_rank, (sum(total_cost) OVER ranking)::BIGINT AS running_cost
FROM priced_stays
GROUP BY client_id
WINDOW ranking AS (ORDER BY total_cost DESC, client_id)
