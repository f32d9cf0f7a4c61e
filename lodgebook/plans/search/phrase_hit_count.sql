-- uses: phrase_match
SELECT request_id, phrase, count(doc_key) AS total_hits
FROM search_requests LEFT JOIN phrase_match USING (request_id)
WHERE field_name = 'description'
GROUP BY ALL
