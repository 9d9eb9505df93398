-- Observed daily value of every quoted band and whether it finished inside the band.
-- Reads the relation `daily` (daily station observations).
WITH bands AS (
  SELECT DISTINCT series_id, event_day, measure, band_low_f, band_high_f FROM contract_quotes
)
SELECT b.*, o.v AS observed,
       CASE WHEN o.v IS NULL THEN NULL
            WHEN (b.band_low_f IS NULL OR b.band_low_f <= o.v) AND (b.band_high_f IS NULL OR o.v < b.band_high_f) THEN 1
            ELSE 0 END AS outcome
FROM bands b
LEFT JOIN (SELECT series_id, day, 'tmax' AS measure, tmax_f AS v FROM daily
           UNION ALL SELECT series_id, day, 'tmin', tmin_f FROM daily) o
  ON o.series_id = b.series_id AND o.day = b.event_day AND o.measure = b.measure
