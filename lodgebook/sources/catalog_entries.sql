-- The categories of each catalog that is a whole JSON object: first place, last description.
WITH members AS (
    SELECT catalog_id, unnest(json_keys(object)) AS category, unnest(json_extract(object, '$.*')) AS value,
           generate_subscripts(json_keys(object), 1) AS place
    FROM (SELECT catalog_id, try_cast(file_text AS JSON) AS object FROM room_catalogs)
    WHERE json_type(object) = 'OBJECT'
)
SELECT catalog_id, (row_number() OVER (PARTITION BY catalog_id ORDER BY min(place)) - 1)::INT AS pos, category,
       arg_max_null(value ->> '$', place) AS description,
       arg_max_null(json_type(value) = 'VARCHAR', place) AS is_text
FROM members
GROUP BY catalog_id, category
