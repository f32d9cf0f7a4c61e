SELECT doc_key, first(doc_key) OVER booking AS original_key, row_number() OVER booking - 1 AS copy_number,
       card IS NOT DISTINCT FROM first(card) OVER booking
           AND services IS NOT DISTINCT FROM first(services) OVER booking AS same_content
FROM registrations
WHERE client_id IS NOT NULL AND room_id IS NOT NULL AND arrival_date IS NOT NULL AND duration_days IS NOT NULL
WINDOW booking AS (PARTITION BY client_id, room_id, arrival_date, duration_days ORDER BY seq)
QUALIFY copy_number > 0
