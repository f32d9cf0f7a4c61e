WITH labelled AS (
    SELECT client_id, duration_days,
           coalesce(year(arrival_date)::VARCHAR, 'UNKNOWN') AS year_label,
           coalesce(nullif(lower(trim(card.sex, ' ')), ''), 'UNKNOWN') AS sex_label,
           strftime(arrival_date, '%Y%m%d')::INT - strftime(card.birth_date, '%Y%m%d')::INT AS age_digits,
           CASE WHEN age_digits >= 0 THEN (age_digits // 100000 * 10)::VARCHAR ELSE 'UNKNOWN' END AS age_label
    FROM registrations
)
SELECT coalesce(year_label, 'ALL') AS arrival_year, coalesce(sex_label, 'ALL') AS sex,
       coalesce(age_label, 'ALL') AS age_band, count(*) AS registration_count, count(DISTINCT client_id) AS guests,
       avg(duration_days) FILTER (WHERE duration_days > 0) AS mean_nights
FROM labelled
GROUP BY CUBE (year_label, sex_label, age_label)
HAVING count(*) > 0
