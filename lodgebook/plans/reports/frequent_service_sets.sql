-- uses: service_orders
WITH RECURSIVE subsets AS (
    SELECT doc_key, [service] AS items FROM service_orders
    UNION ALL
    SELECT doc_key, list_append(items, service)
    FROM subsets JOIN service_orders USING (doc_key) WHERE service > items[-1]
),
frequent AS (
    SELECT items, count(*) AS baskets, (SELECT count(DISTINCT doc_key) FROM service_orders) AS total
    FROM subsets
    GROUP BY items
    HAVING 100 * count(*) >= (SELECT count(DISTINCT doc_key) FROM service_orders)
)
SELECT array_to_string(sets.items, ' | ') AS service_set, len(sets.items)::INT AS set_size, sets.baskets,
       sets.baskets / sets.total AS support, support / product(singles.baskets / singles.total) AS lift
FROM frequent AS sets JOIN frequent AS singles ON len(singles.items) = 1 AND list_has_all(sets.items, singles.items)
GROUP BY sets.items, sets.baskets, sets.total
