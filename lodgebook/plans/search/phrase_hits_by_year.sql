-- uses: phrase_match
WITH hits AS (
    SELECT request_id, doc_key, client_id, year(arrival_date)::INT AS year
    FROM phrase_match JOIN registrations USING (doc_key)
    WHERE arrival_date IS NOT NULL
)
SELECT request_id, year, count(doc_key) AS hits, count(DISTINCT client_id) AS guests
FROM search_requests LEFT JOIN hits USING (request_id)
WHERE field_name IN (
    'services', 'last_name', 'given_names', 'sex', 'birth_place', 'id_document', 'issuer_code', 'issuer', 'address'
)
GROUP BY request_id, year
