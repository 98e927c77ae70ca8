-- Plays and listeners for every UTC weekday (Monday = 1) and hour.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), cells AS (
  SELECT CAST(isodow(timezone('UTC', ts)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
         count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM valid GROUP BY 1, 2
), grid AS (
  SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(d), range(0, 24) u(h)
)
SELECT weekday, hour, coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners
FROM grid LEFT JOIN cells USING (weekday, hour) ORDER BY weekday, hour
