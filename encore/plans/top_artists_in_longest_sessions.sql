-- The 10 artist ids played most within the 50 longest sessions.
WITH plays AS (
  SELECT user_id, ts, track_id, artist_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms
  FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), flagged AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS idle_ms,
         CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 1200000
              THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY ms) AS BIGINT) AS session_no
  FROM flagged
), sessions AS (
  SELECT user_id, session_no, min(ts) AS session_start, max(ts) AS session_end,
         min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS plays
  FROM numbered GROUP BY user_id, session_no
), longest AS (
  SELECT user_id, session_no FROM sessions ORDER BY plays DESC, user_id, start_ms LIMIT 50
), counted AS (
  SELECT artist_id, count(*) AS plays FROM numbered JOIN longest USING (user_id, session_no)
  WHERE artist_id IS NOT NULL GROUP BY artist_id
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays
FROM counted ORDER BY plays DESC, artist_id LIMIT 10
