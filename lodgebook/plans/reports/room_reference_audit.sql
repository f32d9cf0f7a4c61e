WITH ids AS (
    SELECT room_id, count(*) FILTER (WHERE NOT is_room) AS registration_count,
           count(*) FILTER (WHERE is_room) AS document_count,
           arg_min_null(price_per_day, seq) FILTER (WHERE is_room) AS used_price,
           count(DISTINCT price_per_day) AS distinct_prices
    FROM (SELECT room_id, false AS is_room FROM registrations UNION ALL BY NAME SELECT *, true AS is_room FROM rooms)
    WHERE room_id IS NOT NULL
    GROUP BY room_id
)
SELECT room_id, 'unknown' AS finding, * EXCLUDE (room_id) FROM ids WHERE document_count = 0
UNION ALL
SELECT room_id, 'unused', * EXCLUDE (room_id) FROM ids WHERE registration_count = 0
UNION ALL
SELECT room_id, 'ambiguous', * EXCLUDE (room_id) FROM ids WHERE document_count > 1
