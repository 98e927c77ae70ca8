-- Rows occurring more than once, with their number of copies.
SELECT user_id, ts, artist_id, artist_name, track_id, track_name, count(*) AS copies
FROM listens GROUP BY ALL HAVING count(*) > 1
