-- Station instants landed more than once, their versions and whether the latest line changed them.
-- Reads the relation `parsed` (parsed hourly lines).
WITH l AS (
  SELECT series_id, timezone('UTC', ts) AS ts, ingested_at,
         {'t': temperature_2m, 'rh': relative_humidity_2m, 'dp': dew_point_2m, 'p': precipitation,
          'w': wind_speed_10m, 'at': apparent_temperature, 'wc': weather_code} AS tup
  FROM parsed WHERE ts IS NOT NULL
)
SELECT series_id, ts, count(*) AS n_lines, count(DISTINCT tup) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min(tup, ingested_at) IS DISTINCT FROM arg_max(tup, ingested_at) AS corrected
FROM l GROUP BY series_id, ts HAVING count(*) >= 2
