-- Each listener's year in review.
WITH valid AS (
  SELECT *, year(ts) AS y, epoch_us(ts) // 1000 AS ms FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), opened AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1200000, true) AS opens FROM valid
), marked AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ms RANGE UNBOUNDED PRECEDING) AS no FROM opened
), longest AS (
  SELECT user_id, y, max(n) AS n FROM (SELECT user_id, year(min(ts)) AS y, count(*) AS n FROM marked GROUP BY user_id, no) GROUP BY user_id, y
), tracks AS (
  SELECT user_id, y, track_id, count(*) AS n, min(track_name) AS name FROM valid GROUP BY ALL
), artists AS (
  SELECT user_id, y, artist_id, count(*) AS n, min(artist_name) AS name, y = min(y) OVER (PARTITION BY user_id, artist_id) AS is_new
  FROM valid WHERE artist_id IS NOT NULL GROUP BY user_id, y, artist_id
), best_tracks AS (
  SELECT user_id, y, track_id, name FROM tracks QUALIFY row_number() OVER (PARTITION BY user_id, y ORDER BY n DESC, track_id) = 1
), best_artists AS (
  SELECT user_id, y, artist_id, name FROM artists QUALIFY row_number() OVER (PARTITION BY user_id, y ORDER BY n DESC, artist_id) = 1
), new_artists AS (
  SELECT user_id, y, count(*) FILTER (is_new) AS n FROM artists GROUP BY user_id, y
)
SELECT t.user_id, CAST(t.y AS INTEGER) AS year, sum(t.n) AS plays, count(*) AS tracks, any_value(b.track_id) AS top_track_id,
       any_value(b.name) AS top_track_name, any_value(a.artist_id) AS top_artist_id, any_value(a.name) AS top_artist_name,
       coalesce(any_value(w.n), 0) AS new_artists, coalesce(any_value(l.n), 0) AS longest_session_plays
FROM tracks t LEFT JOIN best_tracks b USING (user_id, y) LEFT JOIN best_artists a USING (user_id, y)
LEFT JOIN new_artists w USING (user_id, y) LEFT JOIN longest l USING (user_id, y)
GROUP BY t.user_id, t.y
