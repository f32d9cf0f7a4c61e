-- uses: all_matches
SELECT request_id, doc_key, min(source_id) AS first_file_id, count(*) AS matching_versions
FROM all_matches JOIN envelopes ON collection = 'room' AND owner = source_id || '/' || item_pos
WHERE source = 'incoming' AND request_id IS NOT NULL
GROUP BY request_id, doc_key
