WITH RECURSIVE cards AS (
    SELECT client_id, birth_date, id_number,
           nullif(replace(lower(trim(COLUMNS('issuer_code|last_name|given_names'), ' ')), 'ё', 'е'), '') AS '\0'
    FROM (SELECT client_id, card.* FROM registrations)
    WHERE client_id IS NOT NULL
),
links AS (
    SELECT a.client_id, b.client_id AS other_id
    FROM cards AS a JOIN cards AS b USING (birth_date, id_number, issuer_code)
    UNION
    SELECT a.client_id, b.client_id FROM cards AS a JOIN cards AS b USING (birth_date, last_name, given_names)
),
reached AS (
    SELECT client_id AS origin, client_id FROM cards
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (client_id)
),
registered AS (SELECT client_id, count(*) AS registration_count FROM cards GROUP BY client_id)
SELECT origin AS client_id, min(reached.client_id) AS person_id, count(*) AS person_ids,
       sum(registration_count)::BIGINT AS person_registrations
FROM reached JOIN registered USING (client_id)
GROUP BY origin
