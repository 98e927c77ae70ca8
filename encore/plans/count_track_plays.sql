-- Valid plays per track.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)
SELECT track_id, count(*) AS "count" FROM valid GROUP BY track_id
