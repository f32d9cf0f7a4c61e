WITH checked AS (
    SELECT doc_key, client_id,
           envelope_id != client_id AS id_mismatch,
           duration_days NOT BETWEEN 1 AND 30 AS duration_range,
           card.id_number NOT BETWEEN 1000 AND 9999 AS id_number_range,
           card.issue_date > arrival_date AS issued_after_arrival,
           card.birth_date > arrival_date AS born_after_arrival,
           NOT regexp_full_match(card.issuer_code, '[0-9]{4}-[0-9]{4}') AS issuer_code_layout,
           len(services) NOT BETWEEN 1 AND 15 AS service_count,
           list_unique(services) < list_count(services) AS service_repeated
    FROM registrations
)
SELECT doc_key, rule, client_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (doc_key, client_id)) INTO NAME rule VALUE broken)
WHERE broken
