SELECT collection, row_number() OVER (PARTITION BY collection ORDER BY seq)::INT AS hit_rank, doc_key, id,
       count(*) OVER (PARTITION BY collection) AS total_docs
FROM (
    SELECT 'client' AS collection, seq, doc_key, envelope_id AS id FROM registrations
    UNION ALL
    SELECT 'room', seq, doc_key, room_id FROM rooms
)
QUALIFY hit_rank <= 30
