-- uses: load_room_documents
SELECT doc_key,
       CASE WHEN stored.seq IS NULL THEN 'inserted'
            WHEN stored.room_id IS NOT DISTINCT FROM sent.room_id
                 AND stored.description IS NOT DISTINCT FROM sent.description
                 AND stored.price_per_day IS NOT DISTINCT FROM sent.price_per_day THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       sent.room_id, stored.price_per_day AS old_price, sent.price_per_day AS new_price,
       stored.description IS DISTINCT FROM sent.description AS description_changed
FROM load_room_documents AS sent LEFT JOIN rooms AS stored USING (doc_key)
