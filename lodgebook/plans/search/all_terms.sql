-- The terms of every text that any query analyzes.
-- uses: word_stems
SELECT source, field_name, owner, element, pos, CASE WHEN field_name = 'issuer_code' THEN word ELSE stem END AS term
FROM all_words JOIN word_stems USING (word)
WHERE field_name = 'issuer_code' OR NOT is_stop
