-- Sessions, largest session and single-play sessions for a range of idle gaps.
WITH plays AS (
  SELECT user_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), gaps(gap_ms) AS (VALUES (0), (60000), (300000), (1200000), (3600000), (86400000)
), flagged AS (
  SELECT g.gap_ms, p.user_id, p.ms,
         CASE WHEN p.ms - lag(p.ms) OVER (PARTITION BY g.gap_ms, p.user_id ORDER BY p.ms) <= g.gap_ms
              THEN 0 ELSE 1 END AS opens
  FROM plays p, gaps g
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY gap_ms, user_id ORDER BY ms) AS session_no FROM flagged
), sessions AS (
  SELECT gap_ms, user_id, session_no, count(*) AS plays FROM numbered GROUP BY 1, 2, 3
)
SELECT CAST(gap_ms AS BIGINT) AS gap_ms, count(*) AS sessions, max(plays) AS largest_session_plays,
       count(*) FILTER (WHERE plays = 1) AS single_play_sessions
FROM sessions GROUP BY gap_ms ORDER BY gap_ms
