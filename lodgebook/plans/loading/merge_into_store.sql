-- The graph is built in full from the documents before and after the merge, and the two are compared.
-- uses: latest_envelopes
WITH stored AS (
    SELECT 'client' AS collection, * EXCLUDE (card), card.* FROM registrations
    UNION ALL BY NAME
    SELECT 'room' AS collection, * FROM rooms
),
states AS (
    SELECT false AS merged, [0, seq] AS place, * FROM stored
    UNION ALL BY NAME
    SELECT true AS merged, [0, seq] AS place, * FROM stored ANTI JOIN latest_envelopes USING (collection, doc_key)
    UNION ALL BY NAME
    SELECT true AS merged, [1, source_id, item_pos] AS place, * FROM latest_envelopes
),
costs AS (SELECT merged, room_id, arg_min_null(price_per_day, place) AS cost FROM states WHERE collection = 'room' GROUP BY ALL),
stays AS (SELECT * FROM states JOIN costs USING (merged, room_id) WHERE collection = 'client' AND client_id IS NOT NULL),
elements AS (
    SELECT merged, 'STAYED' AS label, doc_key AS element_id, client_id, room_id, duration_days FROM stays
    UNION ALL BY NAME
    SELECT DISTINCT merged, 'Room' AS label, room_id::VARCHAR AS element_id, room_id, cost FROM stays
    UNION ALL BY NAME
    SELECT merged, 'Client' AS label, client_id::VARCHAR AS element_id, client_id, arrival_date, last_name, given_names,
           birth_date, sex, birth_place, id_document, id_number, issue_date, issuer_code, issuer, address
    FROM stays
    QUALIFY row_number() OVER (PARTITION BY merged, client_id ORDER BY place DESC) = 1
),
differing AS (SELECT * EXCLUDE (merged), bool_or(merged) AS is_new FROM elements GROUP BY ALL HAVING count(*) = 1)
SELECT label, element_id,
       CASE WHEN count(*) OVER same = 2 THEN 'changed' WHEN is_new THEN 'added' ELSE 'removed' END AS change_kind,
       client_id, room_id, duration_days, arrival_date, last_name, cost
FROM differing
WINDOW same AS (PARTITION BY label, element_id)
QUALIFY is_new = max(is_new) OVER same
