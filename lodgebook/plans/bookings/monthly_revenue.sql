-- uses: booked_nights, first_rooms
WITH earned AS (
    SELECT date_trunc('month', night)::DATE AS month, night, price_per_day
    FROM booked_nights JOIN first_rooms USING (room_id)
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM earned)
SELECT month, count(night) AS nights, coalesce(sum(price_per_day), 0)::BIGINT AS revenue,
       avg(price_per_day) AS average_rate, lag(revenue, 12) OVER (ORDER BY month) AS revenue_year_before
FROM months LEFT JOIN earned USING (month)
GROUP BY month
