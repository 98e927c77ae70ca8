-- Every row with null track ids rebuilt from track name, artist id and artist name.
SELECT user_id, ts, artist_id, artist_name,
       coalesce(track_id, CASE WHEN coalesce(track_name, '') || coalesce(artist_id, '') || coalesce(artist_name, '') <> ''
                               THEN coalesce(track_name, '') || '-' || coalesce(artist_id, '') || '-' || coalesce(artist_name, '') END) AS track_id,
       track_name
FROM listens
