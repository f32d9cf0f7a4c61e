-- uses: envelopes
SELECT date_trunc('hour', guest_feed.sent_at) AS window_start, count(*) AS deliveries,
       count(*) - count(DISTINCT seq) AS redeliveries,
       count(DISTINCT seq) FILTER (WHERE reason IS NULL) AS accepted,
       count(DISTINCT seq) FILTER (WHERE reason = 'unreadable') AS unreadable,
       count(DISTINCT seq) FILTER (WHERE reason != 'unreadable') AS rejected
FROM guest_feed JOIN envelopes ON collection = 'client' AND source_id = seq
GROUP BY window_start
