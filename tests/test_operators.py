"""Operator behaviour on small hand-built inputs, including odd rows."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermocast.functions.numeric import code_label, normal_cdf, parse_code, parse_decimal
from thermocast.functions.timefn import (hours_in_local_day, local_day, local_text_with_offset, parse_instant,
                                         years_before)
from thermocast.functions.calendar import calendar_columns, seasonal_columns
from thermocast.operators.dedup import latest_per_key
from thermocast.operators.gaps import consecutive_gaps
from thermocast.operators.splits import day_blocks, day_kfold, day_split, rolling_origin_folds, time_holdout
from thermocast.operators.windows import (prior_rolling_mean, prior_rolling_sum, rolling_mean, rolling_std,
                                          series_window)
from thermocast.session import configure


def test_window_conventions(spark):
    xs = [10, 20, 30, None, 50, 60, 100]
    df = spark.createDataFrame([("s", i + 1, float(x) if x is not None else None) for i, x in enumerate(xs)],
                               "k string, t int, x double")
    w = series_window(["k"], "t")
    out = df.select("t", F.lag("x").over(w).alias("lag1"), F.lead("x").over(w).alias("lead1"),
                    rolling_mean(w, "x", 3).alias("m"), rolling_std(w, "x", 3).alias("s"),
                    prior_rolling_mean(w, "x", 3).alias("pm"), prior_rolling_sum(w, "x", 3).alias("ps"))
    rows = {r.t: r for r in out.collect()}
    assert [rows[i].lag1 for i in range(1, 8)] == [None, 10, 20, 30, None, 50, 60]
    assert [rows[i].lead1 for i in range(1, 8)] == [20, 30, None, 50, 60, 100, None]
    assert [rows[i].m for i in range(1, 8)] == [None, None, 20, None, None, None, 70]
    assert rows[3].s == pytest.approx(10.0)
    assert rows[7].s == pytest.approx(26.4575, abs=1e-4)
    assert [rows[i].pm for i in range(1, 8)] == [None, 10, 15, 20, 25, 40, 55]
    assert [rows[i].ps for i in range(1, 8)] == [None, 10, 30, 60, 50, 80, 110]


def test_parse_instant_and_dirty_values(spark):
    configure(spark)
    df = spark.createDataFrame(
        [("2023-11-05 01:00:00-05:00",), ("2023-11-05 01:00:00-06:00",), ("2024-04-30 10:00:00",),
         ("2024-13-45 99:00:00",), ("n/a",), ("",), (None,)], "d string")
    got = [r.e for r in df.select(F.unix_seconds(parse_instant("d")).alias("e")).collect()]
    assert got == [1699164000, 1699167600, 1714471200, None, None, None, None]
    # Made-up junk measure text for this test, shaped like the junk found in landed files.
    nums = spark.createDataFrame([(" 1.5 ",), ("abc",), ("",), ("NaN",), ("1d",), ("-3",), (None,)], "v string")
    assert [r.p for r in nums.select(parse_decimal("v").alias("p")).collect()] == [1.5, None, None, None, None, -3.0,
                                                                                   None]
    codes = spark.createDataFrame([("3",), ("3.0",), ("",), ("3.5",), (None,)], "v string")
    assert [r.c for r in codes.select(parse_code("v").alias("c")).collect()] == [3, 3, None, None, None]


def test_local_days_and_daylight_saving(spark):
    configure(spark)
    days = spark.createDataFrame([(dt.date(2023, 3, 12),), (dt.date(2023, 11, 5),), (dt.date(2023, 6, 1),)],
                                 "day date")
    hours = [r.h for r in days.select(hours_in_local_day("day", "America/Chicago").alias("h")).collect()]
    assert hours == [23, 25, 24]
    ts = spark.createDataFrame([(1699164000,), (1699167600,)], "e long").select(F.timestamp_seconds("e").alias("ts"))
    out = ts.select(local_day("ts", "America/Chicago").alias("d"),
                    local_text_with_offset("ts", "America/Chicago").alias("txt")).collect()
    assert [r.txt for r in out] == ["2023-11-05 01:00:00-05:00", "2023-11-05 01:00:00-06:00"]
    assert {r.d for r in out} == {dt.date(2023, 11, 5)}
    back = spark.createDataFrame([(r.txt,) for r in out], "t string").select(F.unix_seconds(parse_instant("t")).alias("e"))
    assert [r.e for r in back.collect()] == [1699164000, 1699167600]


def test_calendar_terms(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),), (dt.date(2024, 2, 29),)], "day date")
    cols = {**calendar_columns("day"), "sin_doy": seasonal_columns("day")["sin_doy"],
            "cos_doy": seasonal_columns("day")["cos_doy"], "back": years_before("day", 10)}
    rows = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert rows[0].dow == 0 and rows[0].doy == 1 and rows[0].month == 1
    assert rows[1].doy == 366
    assert (round(rows[0].sin_doy, 6), round(rows[0].cos_doy, 6)) == (0.017202, 0.999852)
    assert (round(rows[1].sin_doy, 6), round(rows[1].cos_doy, 6)) == (0.012901, 0.999917)
    assert rows[2].back == dt.date(2014, 2, 28)


def test_code_labels(spark):
    df = spark.createDataFrame([(3,), (None,), (10,)], "c smallint")
    assert [r.l for r in df.select(code_label("c").alias("l")).collect()] == ["3", "nan", "10"]


def test_latest_per_key_prefers_order_then_payload(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 3, 7.0), ("a", 2, 9.0), ("b", 1, None), ("b", 1, None)], "k string, o int, v double")
    out = {r.k: r for r in latest_per_key(df, ["k"], ["o"], ["o", "v"]).collect()}
    assert out["a"].v == 7.0 and out["b"].v is None


def test_time_holdout_counts(spark):
    df = spark.createDataFrame([("s", i) for i in range(29)], "k string, t int")
    counts = {r.split: r["count"] for r in time_holdout(df, ["k"], "t").groupBy("split").count().collect()}
    assert counts == {"train": 23, "validation": 6}


def test_day_split_sizes_and_repeatability(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), 10) for i in range(25)],
                                 "day date, n_rows long")
    a = {r.day: r.split for r in day_split(days).collect()}
    b = {r.day: r.split for r in day_split(days.repartition(5).orderBy(F.rand())).collect()}
    assert a == b
    sizes = pd.Series(list(a.values())).value_counts().to_dict()
    assert sizes == {"train": 16, "validation": 4, "test": 5}


def test_blocks_and_folds(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(13)], "day date")
    blocks = day_blocks(days)
    sizes = sorted(r["count"] for r in blocks.groupBy("block").count().collect())
    assert sizes == [2, 2, 3, 3, 3]
    order = [r.block for r in blocks.orderBy("day").collect()]
    assert order == sorted(order)
    folds = rolling_origin_folds(blocks).collect()
    assert sorted({r.fold for r in folds}) == [1, 2, 3, 4]
    for f in range(1, 5):
        val = [r for r in folds if r.fold == f and r.role == "validation"]
        train = [r for r in folds if r.fold == f and r.role == "train"]
        assert {r.block for r in val} == {f + 1}
        assert max(r.day for r in train) < min(r.day for r in val)


def _greedy(counts, k):
    loads = [0] * k
    out = {}
    for day, n in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])):
        f = min(range(k), key=lambda i: (loads[i], i))
        out[day] = f
        loads[f] += n
    return out


def test_kfold_matches_brute_force(spark):
    counts = {dt.date(2024, 1, 1) + dt.timedelta(days=i): (i * 37) % 11 + 1 for i in range(23)}
    df = spark.createDataFrame(list(counts.items()), "day date, n_rows long")
    got = {r.day: r.fold for r in day_kfold(df).collect()}
    assert got == _greedy(counts, 5)
    loads = pd.Series(counts).groupby(pd.Series(got)).sum()
    assert loads.max() - loads.min() <= max(counts.values())


def test_normal_cdf_accuracy(spark):
    zs = [-6.0, -3.0, -1.96, -0.5, 0.0, 0.3, 1.0, 2.5, 8.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(normal_cdf("z").alias("p")).collect()]
    for z, p in zip(zs, got):
        assert abs(p - 0.5 * math.erfc(-z / math.sqrt(2))) < 2e-7


def test_gaps_match_a_plain_scan(spark):
    configure(spark)
    base = dt.datetime(2024, 1, 1)
    offs = [0, 1, 2, 5, 6, 30, 31, 31.5, 80]
    rows = [("s", base + dt.timedelta(hours=h)) for h in offs] + [("t", base), ("t", base + dt.timedelta(hours=3))]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp")
    got = sorted((r.series_id, r.gap_seconds) for r in consecutive_gaps(df, "series_id", "ts").collect())
    expected = []
    for s in ("s", "t"):
        ts = sorted(t for k, t in rows if k == s)
        expected += [(s, int((b - a).total_seconds())) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 3600]
    assert got == sorted(expected)


def test_frame_helpers(spark):
    from thermocast.operators.frames import infer_features, one_hot, preview, resolve_time_column

    df = spark.createDataFrame([("2024-01-01 00:00:00", 1.0, "3", True)], "time string, x double, code string, b boolean")
    assert resolve_time_column(df).columns[0] == "date"
    other = spark.createDataFrame([("t", 1)], "stamp string, y int")
    assert resolve_time_column(other).columns == ["date", "y"]
    assert infer_features(df, ["x"]) == ["b"]
    codes = spark.createDataFrame([("0",), ("10",), ("99",)], "c string")
    out = one_hot(codes, "c", ["0", "10", "3"]).collect()
    assert [tuple(r) for r in out] == [(1, 0, 0), (0, 1, 0), (0, 0, 0)]
    assert [r.c for r in preview(codes, ["c"], 2).collect()] == ["0", "10"]


def test_time_index_excludes_end(spark):
    from thermocast.functions.timefn import time_index

    configure(spark)
    df = spark.createDataFrame([(0, 3 * 3600, 3600), (0, 0, 3600), (10, 20, 0)], "a long, b long, s long")
    import calendar

    rows = df.select(time_index("a", "b", "s").alias("ix")).collect()
    got = [[calendar.timegm(t.timetuple()) for t in r.ix] for r in rows]
    assert got == [[0, 3600, 7200], [], []]
