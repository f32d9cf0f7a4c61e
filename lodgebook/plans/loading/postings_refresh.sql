-- uses: text_postings, load_room_documents
WITH earlier AS (
    SELECT doc_key, pos, term FROM text_postings SEMI JOIN load_room_documents USING (doc_key)
    WHERE field_name = 'description'
),
later AS (
    SELECT doc_key, pos, term
    FROM all_terms JOIN load_room_documents ON source = 'incoming' AND owner = file_id || '/' || item_pos
)
SELECT *, 'removed' AS change_kind FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
