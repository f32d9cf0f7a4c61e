-- uses: ranked_rooms
SELECT hit_rank, doc_key, room_id, description, price_per_day, score, total_hits
FROM ranked_rooms
WHERE request = 'luxury' AND hit_rank <= 10
