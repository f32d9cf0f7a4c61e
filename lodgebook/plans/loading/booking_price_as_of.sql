-- uses: latest_envelopes, first_rooms
WITH chosen AS (
    SELECT guest.doc_key, guest.room_id, guest.duration_days,
           CASE WHEN sent.room_id IS NOT NULL THEN sent.price_per_day ELSE stored.price_per_day END AS price_per_day,
           CASE WHEN sent.room_id IS NOT NULL THEN 'file' WHEN stored.room_id IS NOT NULL THEN 'stored'
                ELSE 'none' END AS price_source
    FROM latest_envelopes AS guest
    LEFT JOIN (SELECT * FROM envelopes WHERE collection = 'room' AND reason IS NULL) AS sent
           ON sent.room_id = guest.room_id AND sent.sent_at <= guest.sent_at
    LEFT JOIN first_rooms AS stored ON stored.room_id = guest.room_id
    WHERE guest.collection = 'client'
    QUALIFY row_number() OVER (
        PARTITION BY guest.doc_key ORDER BY sent.sent_at DESC, sent.source_id DESC, sent.item_pos DESC
    ) = 1
)
SELECT *, duration_days::BIGINT * price_per_day AS stay_cost FROM chosen
