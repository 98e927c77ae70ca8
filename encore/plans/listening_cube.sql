-- Plays and distinct listeners by month, country and artist, with every subtotal.
WITH valid AS (
  SELECT strftime(ts, '%Y-%m') AS month, nullif(lower(trim(country)), '') AS country_key, artist_id, l.user_id
  FROM listens l LEFT JOIN listeners p ON p.user_id = l.user_id
  WHERE l.user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
)
SELECT grouping(month) = 0 AS by_month, grouping(country_key) = 0 AS by_country, grouping(artist_id) = 0 AS by_artist,
       month, country_key, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM valid GROUP BY CUBE (month, country_key, artist_id)
