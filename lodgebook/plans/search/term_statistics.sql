-- uses: text_postings
WITH fields AS (
    SELECT field_name, count(DISTINCT doc_key) AS field_docs, count(*) / field_docs AS avg_length
    FROM text_postings
    GROUP BY field_name
)
SELECT field_name, term, count(DISTINCT doc_key) AS doc_freq, count(*) AS total_freq, field_docs, avg_length,
       ln(1 + (field_docs - doc_freq + 0.5) / (doc_freq + 0.5)) AS idf
FROM text_postings JOIN fields USING (field_name)
GROUP BY field_name, term, field_docs, avg_length
