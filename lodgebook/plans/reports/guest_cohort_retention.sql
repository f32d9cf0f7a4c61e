WITH arrivals AS (
    SELECT client_id, year(arrival_date)::INT AS year, min(year) OVER (PARTITION BY client_id) AS cohort_year
    FROM registrations
    WHERE client_id IS NOT NULL AND arrival_date IS NOT NULL
),
grid AS (
    SELECT cohort_year, unnest(generate_series(cohort_year, (SELECT max(year) FROM arrivals)))::INT AS year,
           count(DISTINCT client_id) AS cohort_size
    FROM arrivals
    GROUP BY cohort_year
)
SELECT cohort_year, year, cohort_size, count(DISTINCT client_id) AS active_guests,
       active_guests / cohort_size AS retention
FROM grid LEFT JOIN arrivals USING (cohort_year, year)
GROUP BY cohort_year, year, cohort_size
