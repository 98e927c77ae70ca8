-- Artist ids sent with two or more names.
WITH named AS (
  SELECT artist_id, artist_name, count(*) AS n FROM listens
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
)
SELECT artist_id, list(artist_name ORDER BY artist_name) AS names, CAST(sum(n) AS BIGINT) AS rows
FROM named GROUP BY artist_id HAVING count(*) >= 2
