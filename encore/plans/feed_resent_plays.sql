-- Plays delivered under two or more delivery ids.
WITH uniq AS (SELECT DISTINCT * FROM scrobble_feed)
SELECT user_id, ts, artist_id, artist_name, track_id, track_name, count(*) AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM uniq GROUP BY user_id, ts, artist_id, artist_name, track_id, track_name HAVING count(*) >= 2
