"""Job-level behaviour: hand-built series, round trips, restarts and the odd tables."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from thermocast.plans import archive, daily, hourly, markets
from thermocast.session import configure


def _readings(spark, n, start=dt.datetime(2024, 1, 1), step_h=1.0, series="s1", codes=None):
    rows = []
    for i in range(n):
        code = codes[i % len(codes)] if codes else 3
        rows.append((series, start + dt.timedelta(hours=i * step_h), 50.0 + i % 7, 60.0, 40.0, 0.0, 5.0, 48.0, code))
    return spark.createDataFrame(rows, "series_id string, ts timestamp, temperature_2m double, "
                                       "relative_humidity_2m double, dew_point_2m double, precipitation double, "
                                       "wind_speed_10m double, apparent_temperature double, weather_code smallint")


def _zones(spark, series=("s1",), tz="UTC"):
    return spark.createDataFrame([(s, tz) for s in series], "series_id string, timezone string")


def test_empty_day_removes_itself_and_neighbours(spark):
    configure(spark)
    rows = []
    for d in range(1, 11):
        if d == 5:
            continue
        for h in range(24):
            rows.append(("s1", dt.datetime(2024, 3, d, h), 50.0 + d, 60.0, 40.0, 0.1, 5.0, 48.0, 3))
    readings = spark.createDataFrame(rows, _readings(spark, 1).schema)
    d = daily.daily_observations_from(readings, _zones(spark))
    day5 = d.where(F.col("day") == dt.date(2024, 3, 5)).first()
    assert day5.n_obs == 0 and day5.precip_sum == 0.0 and day5.tmax_f is None
    feats = daily.daily_features_from(d)
    assert [r.day.day for r in feats.orderBy("day").collect()] == [2, 3, 7, 8, 9]
    assert feats.columns[2:30] == daily.DAILY_FEATURES


def test_archive_ingest_with_short_array_and_overlap(spark):
    configure(spark)
    # Made-up archive responses for this test: one short array, one later overlapping window.
    nan = float("nan")
    t0 = 1_700_000_000
    good = [[50.0, 51.0, 52.0], [60.0, 60.0, 60.0], [40.0, 40.0, 40.0], [None, 0.1, 0.0], [5.0, nan, 5.0],
            [48.0, 48.0, 48.0], [3.0, 3.0, 2.0]]
    short = [v[:] for v in good]
    short[6] = [3.0, 3.0]
    later = [[70.0, 71.0, 72.0]] + [v[:] for v in good[1:]]
    rows = [
        (1, "a1", 1.0, 2.0, None, 0, "UTC", (t0, t0 + 3 * 3600, 3600, good), dt.datetime(2024, 1, 1)),
        (2, "a1", 1.0, 2.0, None, 0, "UTC", (t0, t0 + 3 * 3600, 3600, short), dt.datetime(2024, 1, 2)),
        (3, "a1", 1.0, 2.0, 5.0, 0, "UTC", (t0 + 3600, t0 + 4 * 3600, 3600, later), dt.datetime(2024, 1, 3)),
    ]
    from thermocast.sources.tables import ARCHIVE_RESPONSE_SCHEMA
    resp = spark.createDataFrame(rows, ARCHIVE_RESPONSE_SCHEMA)
    bad = archive.length_violations_from(resp).collect()
    assert [(r.response_id, r.variable, r.expected, r.actual) for r in bad] == [(2, "weather_code", 3, 2)]
    out = {r.ts: r for r in archive.archive_readings_from(resp).collect()}
    # Incomplete instants are dropped inside each response before the latest fetch wins: hour 0
    # and hour 2 come from response 1, hours 1 and 3 from the later response 3.
    at = {int((k - dt.datetime(1970, 1, 1)).total_seconds()) - t0: r for k, r in out.items()}
    assert {h: r.temperature_2m for h, r in at.items()} == {0: 50.0, 3600: 70.0, 7200: 52.0, 10800: 72.0}
    assert at[0].precipitation == 0.0 and at[3600].precipitation == 0.0
    assert at[0].weather_code == 3 and at[7200].weather_code == 2


def _split_landing(spark, sf, folder, parts):
    """Copy hourly lines into several landing files ordered by ingestion time."""
    from pyspark.sql import Window

    lines = spark.read.parquet(os.path.join(sf, "hourly_obs.parquet"))
    ranked = lines.withColumn("__part", F.ntile(parts).over(Window.orderBy("ingested_at", "source_file", "date")))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_positions_hysteresis_and_caps(spark):
    """Entry at |edge| >= 0.05, hold while >= 0.02, exit below; caps scale positions down."""
    from thermocast.plans.trading import positions_from

    # Made-up quote snapshots for this test.
    t0 = dt.datetime(2024, 11, 12, 15)
    edges = [0.06, 0.03, 0.01, 0.03, -0.08]
    rows = [(i, "s1", dt.date(2024, 11, 13), "tmax", 40.0, 42.0, t0 + dt.timedelta(hours=i), 0.30, 0.34, False, 0.32,
             0.32 + e, e) for i, e in enumerate(edges)]
    schema = ("quote_id long, series_id string, event_day date, measure string, band_low_f double, "
              "band_high_f double, quoted_at timestamp, yes_bid double, yes_ask double, crossed boolean, "
              "mid double, prob double, edge double")
    q = spark.createDataFrame(rows, schema)
    probs = spark.createDataFrame([("s1", dt.date(2024, 11, 13), "tmax", 40.0, 42.0, 2.0)],
                                  "series_id string, event_day date, measure string, band_low_f double, "
                                  "band_high_f double, sigma double")
    out = positions_from(q, probs, contract_cap=10.0).orderBy("quoted_at").collect()
    assert [r.state for r in out] == ["entry", "hold", "flat", "flat", "entry"]
    assert [r.side for r in out] == ["buy_yes", "buy_yes", None, None, "sell_yes"]
    assert all(r.exposure <= 10.0 + 1e-9 for r in out)


KEYED = [
    (hourly.hourly_clean, ["series_id", "ts"]), (hourly.reading_conflicts, ["series_id", "ts"]),
    (hourly.null_profile, ["series_id", "column"]), (hourly.daily_completeness, ["series_id", "day"]),
    (daily.daily_observations, ["series_id", "day"]), (daily.daily_feature_matrix, ["series_id", "day"]),
    (daily.persistence_slice, ["series_id"]), (daily.climatology_normals, ["series_id", "doy"]),
    (archive.archive_ingest, ["series_id", "ts"]), (archive.all_station_readings, ["series_id", "ts"]),
    (markets.market_next_day_returns, ["market", "trade_day"]), (markets.quote_edges, ["quote_id"]),
    (markets.contract_outcomes, ["series_id", "event_day", "measure", "band_low_f", "band_high_f"]),
    (markets.band_probabilities, ["series_id", "event_day", "measure", "band_low_f", "band_high_f"]),
    
]


@pytest.mark.parametrize("fn,keys", KEYED, ids=[f.__name__ for f, _ in KEYED])
def test_odd_tables_keep_keys_unique(spark, data_root, fn, keys):
    """Repeated rows and repeated keys in landed data never duplicate a result key."""
    df = fn(spark, os.path.join(data_root, "odd"))
    assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
