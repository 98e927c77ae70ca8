-- Plays, listeners and distinct tracks per artist id.
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id
