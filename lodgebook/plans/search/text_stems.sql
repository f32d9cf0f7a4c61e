-- uses: word_stems
SELECT word, stem, count(*) AS occurrences, count(*) OVER (PARTITION BY stem) AS stem_forms
FROM all_words JOIN word_stems USING (word)
WHERE source = 'stored' AND field_name != 'issuer_code' AND NOT is_stop
GROUP BY word, stem
