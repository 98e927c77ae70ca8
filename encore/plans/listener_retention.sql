-- Listeners of each first month who play so many months later.
WITH months AS (
  SELECT DISTINCT user_id, year(ts) * 12 + month(ts) - 1 AS m FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), firsts AS (
  SELECT user_id, min(m) AS c FROM months GROUP BY user_id
), sizes AS (
  SELECT c, count(*) AS n FROM firsts GROUP BY c
)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(m - c AS INTEGER) AS months_after, n AS cohort_listeners,
       count(*) AS active_listeners, count(*) / n AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (c) GROUP BY c, m, n
