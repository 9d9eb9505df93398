"""Cases in which a job once gave a wrong answer."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from thermocast.plans import archive, markets, trading
from thermocast.sources.models import input_version

DAY = dt.date(2024, 6, 10)


def test_strict_length_check_raises(spark, sf001):
    assert archive.archive_length_check(spark, sf001).count() > 0
    with pytest.raises(ValueError, match="expected"):
        archive.archive_length_check(spark, sf001, strict=True)


def test_a_new_file_in_a_nested_folder_is_new_input(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/hourly_obs.parquet/part=1")
    before = input_version(spark, tmp_dir)
    with open(f"{tmp_dir}/unrelated", "w") as file:
        file.write("x")
    assert input_version(spark, tmp_dir) == before
    with open(f"{tmp_dir}/hourly_obs.parquet/part=1/new", "w") as file:
        file.write("x")
    assert input_version(spark, tmp_dir) != before


def test_missing_values_are_counted_before_incomplete_rows_go(spark, sf001, tmp_dir):
    missing = archive.run_archive_ingest(spark, sf001, f"{tmp_dir}/out")["missing"]
    assert missing.agg(F.sum("n_missing")).first()[0] > 0


def test_a_position_closes_when_its_edge_turns(spark):
    """+0.06 opens a position; -0.03 is too weak to open the opposite one."""
    band = {"series_id": "s", "event_day": DAY, "measure": "tmax", "band_low_f": 70.0, "band_high_f": 72.0}
    quotes = [band | {"quote_id": k, "quoted_at": dt.datetime(2024, 6, 9, 15 + k), "yes_bid": 0.4, "yes_ask": 0.42, "edge": edge}
              for k, edge in enumerate([0.06, 0.03, -0.03, 0.03, -0.06])]
    probs = spark.createDataFrame([band | {"sigma": 2.0}])
    out = trading.positions_from(spark.createDataFrame(quotes), probs).orderBy("quote_id").collect()
    assert [r["state"] for r in out] == ["entry", "hold", "flat", "flat", "entry"]
    assert out[2]["contracts"] == 0 and out[4]["side"] == "sell_yes"


def test_the_eve_of_an_event_changes_no_trading_price(spark, sf001):
    from thermocast.plans.daily import daily_observations
    from thermocast.sources.tables import read_table

    quotes = read_table(spark, sf001, "contract_quotes")
    event = quotes.select("series_id", "event_day").orderBy("series_id", "event_day").first()
    own = (F.col("series_id") == event["series_id"]) & (F.col("event_day") == event["event_day"])
    quotes = quotes.where(own)
    daily = daily_observations(spark, sf001).where(F.col("series_id") == event["series_id"]).cache()
    without = daily.where(F.col("day") != event["event_day"] - dt.timedelta(days=1))
    prices = lambda table: sorted(map(str, markets.band_probabilities_from(quotes, table, gap=1).collect()))
    assert prices(daily) == prices(without)


def test_a_season_grows_over_its_own_days(spark):
    """Two made-up winter days a year apart earn 100 and 50 on 10,000; the year counts for the whole, not for winter."""
    bands = [{"series_id": "s", "event_day": dt.date(2024 + k, 1, 10), "measure": "tmax", "band_low_f": 70.0, "band_high_f": 72.0} for k in range(2)]
    rows = [band | {"quote_id": k, "quoted_at": dt.datetime(2024 + k, 1, 9), "side": "buy_yes", "price": 0.5, "contracts": 200.0 - 100 * k,
                    "exposure": 100.0} for k, band in enumerate(bands)]
    outcomes = spark.createDataFrame([band | {"outcome": 1} for band in bands])
    got = {r.scope: r for r in trading.backtest_from(spark.createDataFrame(rows), outcomes).collect()}
    assert got["winter"].cagr == pytest.approx(1.015 ** (365.25 / 2) - 1)
    assert got["all"].cagr == pytest.approx(1.015 ** (365.25 / 367) - 1)
    assert (got["all"].n_days, got["all"].hit_rate, got["all"].turnover, got["all"].max_drawdown) == (2, 1.0, 0.02, 0.0)


def test_a_zone_whose_weights_are_zero_has_no_index(spark, sf0001, tmp_dir):
    from thermocast.plans import daily

    for table in ("hourly_obs", "zones"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_dir}/{table}.parquet")
    spark.read.parquet(f"{sf0001}/stations.parquet").withColumn("zone_weight", F.lit(0.0)).write.parquet(f"{tmp_dir}/stations.parquet")
    rows = daily.zone_weather_index(spark, tmp_dir).collect()
    assert rows and all((r.weight_sum, r.hdd_index, r.cdd_index, r.tavg_index) == (0, None, None, None) for r in rows)
