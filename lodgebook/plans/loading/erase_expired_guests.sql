-- uses: all_terms
WITH aged AS (
    SELECT *, DATE '2020-01-01' - coalesce(arrival_date, stored_at::DATE) > greatest(duration_days, 0) AS is_old
    FROM registrations
),
judged AS (
    SELECT *, NOT CASE WHEN client_id IS NULL THEN is_old ELSE bool_and(is_old) OVER (PARTITION BY client_id) END AS kept
    FROM aged
),
stays AS (SELECT * FROM judged SEMI JOIN rooms USING (room_id) WHERE client_id IS NOT NULL),
entries AS (
    SELECT 'collection' AS part, 'client' AS name, kept FROM judged
    UNION ALL SELECT 'collection', 'room', true FROM rooms
    UNION ALL SELECT 'graph', 'STAYED', kept FROM stays
    UNION ALL SELECT 'graph', 'Client', bool_or(kept) FROM stays GROUP BY client_id
    UNION ALL SELECT 'graph', 'Room', bool_or(kept) FROM stays GROUP BY room_id
    UNION ALL
    SELECT 'index', field_name, coalesce(kept, true) FROM all_terms LEFT JOIN judged ON owner = doc_key
    WHERE source = 'stored'
    -- A part without rows is listed too.
    UNION ALL SELECT 'collection', unnest(['client', 'room']), NULL
    UNION ALL SELECT 'graph', unnest(['STAYED', 'Client', 'Room']), NULL
    UNION ALL
    SELECT 'index', unnest(['description', 'services', 'last_name', 'given_names', 'sex', 'birth_place',
                            'id_document', 'issuer_code', 'issuer', 'address']), NULL
)
SELECT part, name, count(kept) AS rows_before, count(*) FILTER (NOT kept) AS rows_removed,
       count(*) FILTER (kept) AS rows_after
FROM entries
GROUP BY ALL
