-- For every artist, the 10 others with the highest share of common listeners.
WITH heard AS (
  SELECT DISTINCT artist_id, user_id FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist_id IS NOT NULL
), sizes AS (
  SELECT artist_id, count(*) AS n FROM heard GROUP BY artist_id
), common AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_listeners
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL
), scored AS (
  SELECT c.*, common_listeners / (a.n + b.n - common_listeners) AS similarity
  FROM common c JOIN sizes a ON a.artist_id = c.artist_id JOIN sizes b ON b.artist_id = c.similar_artist_id
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id) AS rank,
       similar_artist_id, common_listeners, similarity
FROM scored QUALIFY rank <= 10
