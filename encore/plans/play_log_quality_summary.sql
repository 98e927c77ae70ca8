-- One count per defect check of the play log.
WITH groups AS (
  SELECT user_id, ts, artist_id, artist_name, track_id, track_name, count(*) AS n FROM listens GROUP BY ALL
), wide AS (
  SELECT
    coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS null_user_id,
    coalesce(sum(n) FILTER (WHERE ts IS NULL), 0) AS null_ts,
    coalesce(sum(n) FILTER (WHERE track_id IS NULL), 0) AS null_track_id,
    coalesce(sum(n) FILTER (WHERE artist_id IS NULL), 0) AS null_artist_id,
    coalesce(sum(n) FILTER (WHERE artist_name IS NULL), 0) AS null_artist_name,
    coalesce(sum(n) FILTER (WHERE track_name IS NULL), 0) AS null_track_name,
    coalesce(sum(n) FILTER (WHERE regexp_replace(artist_name, '^\s+|\s+$', '', 'g') = ''
                               OR regexp_replace(track_name, '^\s+|\s+$', '', 'g') = ''), 0) AS blank_name,
    coalesce(sum(n) FILTER (WHERE user_id IS NULL OR ts IS NULL OR track_id IS NULL), 0) AS incomplete,
    coalesce(sum(n - 1), 0) AS extra_copy,
    coalesce(sum(n), 0) AS total
  FROM groups
)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM wide
UNPIVOT (rows FOR "check" IN (null_user_id, null_ts, null_track_id, null_artist_id, null_artist_name,
                              null_track_name, blank_name, incomplete, extra_copy, total))
