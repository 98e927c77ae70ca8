-- Each listener's 10 most played tracks.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), counted AS (
  SELECT user_id, track_id, count(*) AS plays FROM valid GROUP BY 1, 2
)
SELECT user_id, rank, track_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_id) AS INTEGER) AS rank FROM counted
) WHERE rank <= 10
