-- The room documents that hold the luxury phrase.
-- uses: all_matches
SELECT owner AS doc_key FROM all_matches WHERE request = 'luxury' AND source = 'stored'
