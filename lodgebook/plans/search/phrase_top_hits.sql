-- uses: ranked_rooms
SELECT request_id, hit_rank, doc_key, room_id, score, total_hits
FROM ranked_rooms
WHERE request_id IS NOT NULL AND hit_rank <= 10
