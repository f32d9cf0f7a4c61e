-- uses: all_terms
SELECT field_name, owner AS doc_key, pos, term FROM all_terms WHERE source = 'stored'
