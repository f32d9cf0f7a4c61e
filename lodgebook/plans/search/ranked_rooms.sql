-- Every room document that matches a search, ranked by BM25.
-- uses: all_matches, term_statistics
WITH weights AS (
    SELECT owner AS request, avg_length, sum(idf) AS weight
    FROM all_terms JOIN term_statistics USING (field_name, term)
    WHERE source = 'request' AND field_name = 'description'
    GROUP BY ALL
),
lengths AS (SELECT doc_key, count(*) AS length FROM text_postings WHERE field_name = 'description' GROUP BY doc_key)
SELECT request, request_id, rooms.*,
       weight * 2.2 * phrase_freq / (phrase_freq + 1.2 * (0.25 + 0.75 * length / avg_length)) AS score,
       row_number() OVER (PARTITION BY request ORDER BY round(score, 6) DESC, seq)::INT AS hit_rank,
       count(*) OVER (PARTITION BY request) AS total_hits
FROM all_matches JOIN weights USING (request) JOIN rooms ON doc_key = owner JOIN lengths USING (doc_key)
WHERE source = 'stored'
