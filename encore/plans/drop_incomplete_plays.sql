-- Rows with a user, a time and a track id.
SELECT user_id, ts, artist_id, artist_name, track_id, track_name FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
