-- Each listener's plays as one list of (ts, track_id) sorted by time then track.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)
SELECT user_id, list({'ts': ts, 'track_id': track_id} ORDER BY ts, track_id) AS plays FROM valid GROUP BY user_id
