-- uses: service_orders, arrivals_by_year
SELECT year, service, count(*) AS orders_count, count(DISTINCT client_id) AS guests, count(*) / doc_count AS uptake,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, service)::INT AS service_rank
FROM service_orders JOIN arrivals_by_year USING (year)
GROUP BY year, service, doc_count
