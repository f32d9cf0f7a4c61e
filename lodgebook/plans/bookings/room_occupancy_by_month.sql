-- uses: booked_nights
SELECT room_id, month, sum(stays)::BIGINT AS booked_nights, count(*)::INT AS occupied_nights, max(stays) AS peak_stays,
       count(*) / day(last_day(month)) AS occupancy
FROM (
    SELECT room_id, date_trunc('month', night)::DATE AS month, night, count(*) AS stays
    FROM booked_nights
    WHERE room_exists
    GROUP BY ALL
)
GROUP BY room_id, month
