-- A visit is a run of consecutive nights, along which the night less its number stays the same.
-- uses: booked_nights
SELECT client_id, min(night) AS visit_start, nullif(max(night), DATE '9999-12-31') + 1 AS visit_end,
       count(DISTINCT doc_key) AS bookings, count(DISTINCT room_id) AS rooms_used
FROM (
    SELECT *, night - dense_rank() OVER (PARTITION BY client_id ORDER BY night)::INT AS run
    FROM booked_nights
    WHERE client_id IS NOT NULL
)
GROUP BY client_id, run
