-- Archive response arrays whose length differs from the response's time index.
WITH r AS (
  SELECT response_id, series_id,
         CASE WHEN hourly.interval > 0 THEN CAST(trunc((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) END
           AS expected,
         hourly.variables AS vars
  FROM archive_responses
),
v AS (
  SELECT r.response_id, r.series_id, r.expected, n.variable,
         coalesce(len(r.vars[n.pos]), 0) AS actual
  FROM r, (VALUES (1, 'temperature_2m'), (2, 'relative_humidity_2m'), (3, 'dew_point_2m'), (4, 'precipitation'),
                  (5, 'wind_speed_10m'), (6, 'apparent_temperature'), (7, 'weather_code')) AS n(pos, variable)
)
SELECT response_id, series_id, variable, expected, CAST(actual AS INTEGER) AS actual
FROM v WHERE expected IS NULL OR actual <> expected
