-- Sessions of all deliveries that do not exist once late deliveries are dropped.
WITH uniq AS (SELECT DISTINCT * FROM scrobble_feed), plays AS (
  SELECT user_id, ts, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms,
         CASE WHEN epoch_us(received_at) - epoch_us(ts) > 86400000000 THEN 1 ELSE 0 END AS late
  FROM uniq WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), modes AS (
  SELECT 'all' AS m, * FROM plays UNION ALL SELECT 'kept' AS m, * FROM plays WHERE late = 0
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY m, user_id ORDER BY ms) <= 1200000
                 THEN 0 ELSE 1 END AS opens
  FROM modes
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY m, user_id ORDER BY ms) AS session_no FROM flagged
), sessions AS (
  SELECT m, user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays,
         CAST(sum(late) AS BIGINT) AS late_plays
  FROM numbered GROUP BY 1, 2, 3
)
SELECT a.user_id, a.session_start, a.session_end, a.plays, a.late_plays
FROM sessions a WHERE a.m = 'all' AND NOT EXISTS (
  SELECT 1 FROM sessions b WHERE b.m = 'kept' AND b.user_id = a.user_id AND b.session_start = a.session_start
    AND b.session_end = a.session_end AND b.plays = a.plays)
