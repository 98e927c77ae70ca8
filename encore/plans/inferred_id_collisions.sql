-- Rebuilt track ids reached from different name tuples.
WITH rows AS (
  SELECT coalesce(track_name, '') AS tn, coalesce(artist_id, '') AS ai, coalesce(artist_name, '') AS an
  FROM listens WHERE track_id IS NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), ids AS (
  SELECT tn || '-' || ai || '-' || an AS inferred_id, tn, ai, an FROM rows WHERE tn || ai || an <> ''
)
SELECT inferred_id, count(DISTINCT (tn, ai, an)) AS tuples, count(*) AS plays
FROM ids GROUP BY inferred_id HAVING count(DISTINCT (tn, ai, an)) >= 2
