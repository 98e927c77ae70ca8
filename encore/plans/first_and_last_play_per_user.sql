-- Each listener's first and last play, plays, active days and tracks.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays,
       count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days, count(DISTINCT track_id) AS tracks
FROM valid GROUP BY user_id
