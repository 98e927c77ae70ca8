-- Each month's two track lists, tested on the listeners of the next calendar month.
WITH valid AS (
  SELECT user_id, epoch_us(ts) // 1000 AS ms, track_id, year(ts) * 12 + month(ts) - 1 AS m FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), opened AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY m, user_id ORDER BY ms) > 1200000, true) AS opens FROM valid
), marked AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY m, user_id ORDER BY ms RANGE UNBOUNDED PRECEDING) AS no FROM opened
), longest AS (
  SELECT m, user_id, no FROM marked GROUP BY m, user_id, no
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, user_id, min(ms)) <= 50
), lists AS (
  SELECT m, 'longest_sessions' AS list, track_id FROM marked JOIN longest USING (m, user_id, no) GROUP BY m, track_id
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, track_id) <= 10
  UNION ALL
  SELECT m, 'most_played', track_id FROM valid GROUP BY m, track_id
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, track_id) <= 10
), listeners AS (
  SELECT m, count(DISTINCT user_id) AS listeners FROM valid GROUP BY m
)
SELECT printf('%04d-%02d', n.m // 12, n.m % 12 + 1) AS month, l.list, n.listeners, count(DISTINCT v.user_id) AS hits
FROM lists l JOIN listeners n ON n.m = l.m + 1 LEFT JOIN valid v ON v.m = l.m + 1 AND v.track_id = l.track_id GROUP BY ALL
