-- Tracks played most within the 50 sessions with most plays (20-minute gap).
WITH plays AS (
  SELECT user_id, ts, track_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms
  FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 1200000
                 THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY ms) AS BIGINT) AS session_no
  FROM flagged
), longest AS (
  SELECT user_id, session_no FROM numbered
  GROUP BY user_id, session_no
  ORDER BY count(*) DESC, user_id, min(ms) LIMIT 50
)
SELECT track_id, count(*) AS "count"
FROM numbered JOIN longest USING (user_id, session_no)
GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 10
