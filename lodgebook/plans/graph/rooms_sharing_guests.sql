-- uses: priced_stays
WITH guests AS (
    SELECT *, count(*) OVER (PARTITION BY room_id) AS room_guests
    FROM (SELECT DISTINCT room_id, client_id FROM priced_stays)
)
SELECT own.room_id, row_number() OVER (PARTITION BY own.room_id ORDER BY count(*) DESC, other.room_id)::INT
       AS neighbour_rank,
       other.room_id AS other_room_id, count(*) AS shared_guests,
       count(*) / (own.room_guests + other.room_guests - count(*)) AS overlap
FROM guests AS own JOIN guests AS other ON own.client_id = other.client_id AND own.room_id != other.room_id
GROUP BY own.room_id, other.room_id, own.room_guests, other.room_guests
QUALIFY neighbour_rank <= 5
