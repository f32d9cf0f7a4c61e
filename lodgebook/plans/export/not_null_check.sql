-- uses: stayed_rows
WITH filled AS (
    SELECT 'clients' AS table_name, count(*) AS row_count,
           unnest(['id', 'card', 'arrival_date', 'duration_days', 'services', 'room_id']) AS column_name,
           unnest([count(client_id), count(card), count(*), count(duration_days), count(services), count(room_id)])
               AS values
    FROM registrations
    UNION ALL
    SELECT 'rooms', count(*), unnest(['id', 'description', 'price_per_day']),
           unnest([count(room_id), count(description), count(price_per_day)])
    FROM rooms
    UNION ALL
    SELECT 'stayed', count(*), unnest(['client_id', 'room_id', 'check_in', 'check_out']),
           unnest([count(client_id), count(room_id), count(check_in), count(check_out)])
    FROM stayed_rows
)
SELECT table_name, column_name, row_count, row_count - values AS null_count, null_count = 0 AS passed FROM filled
