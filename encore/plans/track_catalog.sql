-- Distinct track and artist attribute tuples of the valid plays.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)
SELECT DISTINCT track_id, track_name, artist_id, artist_name FROM valid
