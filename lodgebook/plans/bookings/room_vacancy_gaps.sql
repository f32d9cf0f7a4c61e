-- uses: booked_nights
SELECT room_id, night + 1 AS vacant_from, lead(night) OVER (PARTITION BY room_id ORDER BY night) AS vacant_until,
       (vacant_until - vacant_from)::INT AS vacant_nights
FROM booked_nights
WHERE room_exists
QUALIFY vacant_nights > 0
