-- uses: all_terms
WITH sets AS (
    SELECT source, owner, list(DISTINCT term) AS terms FROM all_terms WHERE field_name = 'description' GROUP BY ALL
),
compared AS (
    SELECT room.owner AS doc_key, category, catalog_id,
           len(list_intersect(room.terms, entry.terms)) / list_unique(room.terms || entry.terms) AS similarity
    FROM sets AS room
    JOIN sets AS entry ON list_has_any(room.terms, entry.terms)
    JOIN catalog_entries ON entry.owner = catalog_id || '/' || pos
    WHERE room.source = 'stored' AND entry.source = 'catalog'
)
SELECT doc_key, room_id, category, catalog_id, coalesce(similarity, 0) AS similarity
FROM rooms LEFT JOIN compared USING (doc_key)
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY compared.similarity DESC, catalog_id DESC, category) = 1
