-- The flagship ranking with every attribute tuple of each kept track attached.
WITH valid AS (
  SELECT * FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), plays AS (
  SELECT user_id, track_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms FROM valid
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
), top AS (
  SELECT track_id, count(*) AS "count"
  FROM numbered JOIN longest USING (user_id, session_no)
  GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 10
), catalog AS (
  SELECT DISTINCT track_id, track_name, artist_id, artist_name FROM valid
)
SELECT top."count", catalog.track_id, catalog.track_name, catalog.artist_id, catalog.artist_name
FROM top JOIN catalog ON top.track_id = catalog.track_id
ORDER BY 1 DESC, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
