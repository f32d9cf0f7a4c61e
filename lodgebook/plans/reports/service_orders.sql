-- Each registration's distinct services, trimmed and lower-cased.
SELECT DISTINCT doc_key, client_id, year(arrival_date)::INT AS year, lower(trim(name, ' ')) AS service
FROM (SELECT *, unnest(services) AS name FROM registrations)
WHERE service != ''
