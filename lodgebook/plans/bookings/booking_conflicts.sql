-- uses: bookings
SELECT own.doc_key, own.client_id, own.room_id, own.check_in, own.check_out, count(*) AS conflicts,
       count(*) FILTER (WHERE rival.day_in = own.day_in AND rival.day_out = own.day_out) AS same_period,
       arg_min(rival.doc_key, rival.seq) AS first_rival
FROM bookings AS own JOIN bookings AS rival
  ON rival.room_id = own.room_id AND rival.client_id != own.client_id
 AND rival.day_in < own.day_out AND own.day_in < rival.day_out
GROUP BY ALL
