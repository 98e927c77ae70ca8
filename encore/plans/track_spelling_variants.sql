-- Track ids with two or more spellings of their names.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), tuples AS (
  SELECT track_id, track_name, artist_id, artist_name, count(*) AS n FROM valid GROUP BY ALL
)
SELECT track_id, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS plays FROM tuples
GROUP BY track_id HAVING count(*) >= 2
