-- The 10 most played tracks, numbered from 1.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), counted AS (
  SELECT track_id, count(*) AS "count" FROM valid GROUP BY track_id
)
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, track_id) AS INTEGER) AS rank, track_id, "count"
FROM counted ORDER BY "count" DESC, track_id LIMIT 10
