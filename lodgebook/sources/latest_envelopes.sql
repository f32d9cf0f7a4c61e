-- Per collection and document key, the last valid envelope and the number of valid ones.
-- uses: envelopes
SELECT *, count(*) OVER (PARTITION BY collection, doc_key) AS versions
FROM envelopes
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY collection, doc_key ORDER BY source_id DESC, item_pos DESC) = 1
