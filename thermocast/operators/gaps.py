"""Gaps between consecutive events of a series, without a per-series sort in one task.

A plain ``lag(ts) over (partition by series order by ts)`` sends each series to one task, which
breaks down when one station holds a large share of all rows. Instead rows are bucketed by UTC
day: consecutive pairs inside a bucket come from a window partitioned by ``(series, bucket)``,
and pairs across buckets come from the per-bucket minimum and maximum, a table of series x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, ts: str) -> DataFrame:
    """``(key, prev_ts, ts)`` for every pair of consecutive instants of a series.

    Repeated instants only add zero-length pairs, so no de-duplicating shuffle is needed.
    """
    base = df.select(key, ts).withColumn("__b", F.date_trunc("day", ts))
    inside = (base.withColumn("__prev", F.lag(ts).over(Window.partitionBy(key, "__b").orderBy(ts)))
              .where(F.col("__prev").isNotNull()).select(key, F.col("__prev").alias("prev_ts"), ts))
    buckets = base.groupBy(key, "__b").agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
    across = (buckets.withColumn("__prev", F.lag("__hi").over(Window.partitionBy(key).orderBy("__b")))
              .where(F.col("__prev").isNotNull())
              .select(key, F.col("__prev").alias("prev_ts"), F.col("__lo").alias(ts)))
    return inside.unionByName(across)


def consecutive_gaps(df: DataFrame, key: str, ts: str, threshold_s: int = 3600) -> DataFrame:
    """Pairs of consecutive readings more than ``threshold_s`` seconds apart."""
    pairs = consecutive_pairs(df, key, ts)
    secs = F.unix_seconds(F.col(ts)) - F.unix_seconds(F.col("prev_ts"))
    return (pairs.withColumn("gap_seconds", secs.cast("long")).where(F.col("gap_seconds") > threshold_s)
            .select(key, F.col("prev_ts").alias("gap_start"), F.col(ts).alias("gap_end"), "gap_seconds"))
