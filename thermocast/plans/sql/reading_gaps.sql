-- Consecutive cleaned readings of a station more than an hour apart.
-- Reads the relation `clean` (cleaned readings).
WITH p AS (
  SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_start, ts AS gap_end FROM clean
)
SELECT series_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
