-- Every row projected onto the three play columns.
SELECT user_id, ts, track_id FROM listens
