-- Idle time between a listener's consecutive plays, bucketed.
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
), bounds(bucket, ord) AS (
  VALUES ('0', 0), ('1000', 1), ('60000', 2), ('300000', 3), ('1200000', 4), ('3600000', 5),
         ('86400000', 6), ('604800000', 7), ('more', 8)
), labelled AS (
  SELECT CASE WHEN idle_ms <= 0 THEN '0' WHEN idle_ms <= 1000 THEN '1000'
              WHEN idle_ms <= 60000 THEN '60000' WHEN idle_ms <= 300000 THEN '300000'
              WHEN idle_ms <= 1200000 THEN '1200000' WHEN idle_ms <= 3600000 THEN '3600000'
              WHEN idle_ms <= 86400000 THEN '86400000' WHEN idle_ms <= 604800000 THEN '604800000'
              ELSE 'more' END AS bucket
  FROM numbered WHERE idle_ms IS NOT NULL
)
SELECT b.bucket, count(l.bucket) AS gaps FROM bounds b LEFT JOIN labelled l USING (bucket)
GROUP BY b.bucket, b.ord ORDER BY b.ord
