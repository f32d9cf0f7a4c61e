-- uses: all_words
SELECT owner AS doc_key, pos, word AS token, is_stop
FROM all_words WHERE source = 'stored' AND field_name = 'description'
