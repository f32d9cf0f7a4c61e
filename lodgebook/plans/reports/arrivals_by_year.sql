WITH years AS (
    SELECT unnest(generate_series(min(year(arrival_date)), max(year(arrival_date))))::INT AS year FROM registrations
)
SELECT year, epoch_ms(make_date(year, 1, 1)) AS key_millis,
       strftime(make_date(year, 1, 1), '%d/%m/%Y') AS key_as_string,
       count(doc_key) AS doc_count
FROM years LEFT JOIN registrations ON year(arrival_date) = year
GROUP BY year
