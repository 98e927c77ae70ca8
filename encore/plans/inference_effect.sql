-- Valid plays, sessions, largest session and tracks without and with rebuilt track ids.
WITH rebuilt AS (
  SELECT user_id, ts,
         coalesce(track_id, CASE WHEN coalesce(track_name, '') || coalesce(artist_id, '') || coalesce(artist_name, '') <> ''
                                 THEN coalesce(track_name, '') || '-' || coalesce(artist_id, '') || '-' || coalesce(artist_name, '') END) AS inferred,
         track_id
  FROM listens
), both_modes AS (
  SELECT 'off' AS mode, user_id, ts, track_id FROM rebuilt
  UNION ALL
  SELECT 'on' AS mode, user_id, ts, inferred AS track_id FROM rebuilt
), plays AS (
  SELECT mode, user_id, track_id, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms FROM both_modes WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY mode, user_id ORDER BY ms) <= 1200000
                 THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY mode, user_id ORDER BY ms) AS session_no FROM flagged
), sessions AS (
  SELECT mode, user_id, session_no, count(*) AS plays FROM numbered GROUP BY 1, 2, 3
)
SELECT s.mode, CAST(sum(plays) AS BIGINT) AS valid_plays, count(*) AS sessions,
       max(plays) AS largest_session_plays,
       (SELECT count(DISTINCT track_id) FROM plays p WHERE p.mode = s.mode) AS tracks
FROM sessions s GROUP BY s.mode ORDER BY s.mode
