-- The play log, each null track_id replaced by the one id that the same song carries elsewhere.
WITH named AS (
  SELECT *, nullif(nfc_normalize(upper(replace(trim(track_name), 'ß', 'SS'))), '') AS t,
         nullif(nfc_normalize(upper(replace(trim(artist_name), 'ß', 'SS'))), '') AS a FROM listens
), by_id AS (
  SELECT t, artist_id, min(track_id) AS id FROM named WHERE track_id IS NOT NULL AND t IS NOT NULL AND artist_id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT track_id) = 1
), by_name AS (
  SELECT t, a, min(track_id) AS id FROM named WHERE track_id IS NOT NULL AND t IS NOT NULL AND a IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT track_id) = 1
)
SELECT n.user_id, n.ts, n.artist_id, n.artist_name,
       coalesce(n.track_id, CASE WHEN n.artist_id IS NULL THEN m.id ELSE i.id END) AS track_id, n.track_name
FROM named n LEFT JOIN by_id i ON i.t = n.t AND i.artist_id = n.artist_id LEFT JOIN by_name m ON m.t = n.t AND m.a = n.a
