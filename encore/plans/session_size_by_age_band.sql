-- Session statistics per listener age band.
WITH plays AS (
  SELECT user_id, ts, track_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms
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
), per_user AS (
  SELECT user_id, count(*) AS sessions, sum(plays) AS plays FROM sessions GROUP BY user_id
), banded AS (
  SELECT p.*, CASE WHEN l.age BETWEEN 13 AND 17 THEN '13-17' WHEN l.age BETWEEN 18 AND 24 THEN '18-24'
                   WHEN l.age BETWEEN 25 AND 34 THEN '25-34' WHEN l.age BETWEEN 35 AND 44 THEN '35-44'
                   WHEN l.age BETWEEN 45 AND 54 THEN '45-54' WHEN l.age BETWEEN 55 AND 100 THEN '55+'
                   ELSE 'unknown' END AS band
  FROM per_user p LEFT JOIN listeners l USING (user_id)
)
SELECT band, count(*) AS listeners, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(plays) AS BIGINT) AS plays, sum(plays) / sum(sessions) AS mean_session_plays
FROM banded GROUP BY band
