-- Per-track play counts with every attribute tuple of the track.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), counted AS (
  SELECT track_id, count(*) AS "count" FROM valid GROUP BY track_id
), catalog AS (
  SELECT DISTINCT track_id, track_name, artist_id, artist_name FROM valid
)
SELECT c."count", k.track_id, k.track_name, k.artist_id, k.artist_name
FROM counted c JOIN catalog k ON c.track_id = k.track_id
