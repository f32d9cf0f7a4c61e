-- uses: all_words
SELECT field_name, word, count(*) AS occurrences
FROM all_words
WHERE source = 'stored' AND field_name != 'issuer_code' AND is_stop
GROUP BY ALL
