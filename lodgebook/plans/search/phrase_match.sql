-- uses: all_matches
SELECT request_id, owner AS doc_key, phrase_freq FROM all_matches WHERE source = 'stored' AND request_id IS NOT NULL
