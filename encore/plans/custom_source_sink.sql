-- The flagship ranking over the shared events table read as plays (24-hour gap).
WITH plays AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id,
         CAST(floor(epoch_us(CAST(ts AS TIMESTAMP)) / 1000.0) AS BIGINT) AS ms,
         json_extract_string(props, '$.k') AS track_id
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND json_extract_string(props, '$.k') IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 86400000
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
