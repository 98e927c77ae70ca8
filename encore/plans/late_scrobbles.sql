-- Deliveries over an hour after the play ('late') or before it ('ahead').
WITH uniq AS (SELECT DISTINCT * FROM scrobble_feed), d AS (
  SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000.0) AS BIGINT) AS delay_ms
  FROM uniq WHERE ts IS NOT NULL
)
SELECT delivery_id, user_id, ts, received_at, delay_ms,
       CASE WHEN delay_ms > 3600000 THEN 'late' ELSE 'ahead' END AS kind
FROM d WHERE delay_ms > 3600000 OR delay_ms < 0
