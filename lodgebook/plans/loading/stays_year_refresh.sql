-- uses: keyed_upsert
WITH stays AS (
    SELECT doc_key, client_id, room_id, arrival_date, duration_days,
           bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM (SELECT *, false AS is_after FROM registrations UNION ALL BY NAME SELECT *, true AS is_after FROM keyed_upsert)
    WHERE client_id IS NOT NULL AND arrival_date IS NOT NULL AND duration_days IS NOT NULL
      AND room_id IN (SELECT room_id FROM rooms)
    GROUP BY ALL
)
SELECT year(arrival_date)::INT AS year,
       count(*) FILTER (WHERE was_there) AS stays_before,
       count(*) FILTER (WHERE NOT was_there) AS stays_added,
       count(*) FILTER (WHERE NOT is_there) AS stays_removed,
       count(*) FILTER (WHERE is_there) AS stays_after,
       coalesce(sum(duration_days) FILTER (WHERE is_there), 0)::BIGINT AS nights_after
FROM stays
GROUP BY ALL
