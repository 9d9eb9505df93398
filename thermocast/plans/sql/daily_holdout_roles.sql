-- Per station, the first 80% of daily feature rows in day order train and the rest validate.
-- Reads the relation `features` (daily feature matrix).
SELECT series_id, day,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY day) AS INTEGER) AS row_number,
       CAST(count(*) OVER (PARTITION BY series_id) AS INTEGER) AS n_rows,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY day)
                 <= floor(CAST(count(*) OVER (PARTITION BY series_id) AS DOUBLE) * 0.8)
            THEN 'train' ELSE 'validation' END AS split
FROM features
