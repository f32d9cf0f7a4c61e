-- uses: envelopes
WITH marked AS (
    SELECT *, row_number() OVER sent AS number,
           number = 1 OR price_per_day IS DISTINCT FROM lag(price_per_day) OVER sent AS opens
    FROM envelopes
    WHERE collection = 'room' AND reason IS NULL
    WINDOW sent AS (PARTITION BY doc_key ORDER BY source_id, item_pos)
),
versioned AS (SELECT *, (count_if(opens) OVER (PARTITION BY doc_key ORDER BY number))::INT AS version FROM marked)
SELECT doc_key, version, arg_min(room_id, number) AS room_id, price_per_day, count(*) AS envelopes,
       arg_min(sent_at, number) AS valid_from, lead(valid_from) OVER (PARTITION BY doc_key ORDER BY version) AS valid_to
FROM versioned
GROUP BY doc_key, version, price_per_day
