"""Spark jobs against reference SQL over the sf0.01 tables."""

import pytest

from thermocast.plans import daily, hourly


def _rank_ok(values, got, q, tie=0.0):
    """``got`` is one of ``values`` and some rank of it lies within max(1, 0.01 n) of ceil(q n).

    Values within ``tie`` of ``got`` count as tied with it (differences of two decimals such as
    45.3 - 45.4 come out in several float representations of the same error).
    """
    import math

    vals = sorted(values)
    n = len(vals)
    exact = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) <= tie]
    return got in vals and bool(ranks) and min(abs(r - exact) for r in ranks) <= tol


def test_temperature_percentiles_within_rank_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    local = hourly.with_local_day(
        hourly.hourly_clean(spark, sf001).select("series_id", "ts", "temperature_2m"), hourly.station_zones(spark, sf001))
    groups = (local.withColumn("month_start", F.trunc("day", "month"))
              .groupBy("series_id", "month_start").agg(F.collect_list("temperature_2m").alias("v")).collect())
    values = {(r.series_id, r.month_start): r.v for r in groups}
    rows = daily.temperature_percentiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r.series_id, r.month_start)]
        assert r.n == len(v)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(v, got, q), (r.series_id, r.month_start, q, got)


def test_residual_intervals_within_rank_tolerance(spark, sf001):
    h = daily.daily_holdout_from(daily.daily_feature_matrix(spark, sf001))
    res = {}
    for r in h.collect():
        for target, lab, fc in (("tmax", r.tmax_f_D1, r.tmax_f), ("tmin", r.tmin_f_D1, r.tmin_f)):
            res.setdefault((r.series_id, target, r.split), []).append((lab, fc))
    for r in daily.residual_intervals(spark, sf001).collect():
        train = [lab - fc for lab, fc in res[(r.series_id, r.target, "train")]]
        assert r.n_train == len(train)
        assert _rank_ok(train, r.p10, 0.1) and _rank_ok(train, r.p90, 0.9)
        val = res.get((r.series_id, r.target, "validation"), [])
        if val:
            inside = sum(1 for lab, fc in val if fc + r.p10 <= lab <= fc + r.p90) / len(val)
            assert r.coverage == inside
