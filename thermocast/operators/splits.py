"""Dataset splits: whole days, folds, chronological blocks and per-series time holdouts.

Day-level splits work on the table of distinct days, whose size is bounded by the calendar span
(366 rows per year) rather than by the number of readings or series, so their global windows
stay small at any data volume. The assignment is then attached to rows with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def time_holdout(df: DataFrame, keys: Sequence[str], order: str, train_frac: float = 0.8) -> DataFrame:
    """Per series, the first ``floor(train_frac * n)`` rows in order train, the rest validate.

    Adds ``row_number``, ``n_rows`` and ``split`` (``train`` / ``validation``).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = df.withColumns({"row_number": F.row_number().over(w).cast("int"), "n_rows": n.cast("int")})
    cut = F.floor(F.col("n_rows").cast("double") * F.lit(float(train_frac)))
    return out.withColumn("split", F.when(F.col("row_number") <= cut, "train").otherwise("validation"))


def _hash_rank(day: str, seed: int):
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(day).cast("string")))


def day_split(days: DataFrame, test_frac: float = 0.2, val_frac: float = 0.2, seed: int = 42,
              day: str = "day") -> DataFrame:
    """Assign whole days to ``train``, ``validation`` and ``test``, repeatably.

    Exactly ``ceil(test_frac * D)`` days are test; of the ``R`` others ``ceil(val_frac * R)`` are
    validation, drawn with ``seed + 1``. Days are ordered by an MD5 of seed and date, so membership
    does not depend on partitioning or row order.
    """
    n_days = F.count(F.lit(1)).over(Window.partitionBy())
    t = days.withColumns({"__r1": F.row_number().over(Window.orderBy(_hash_rank(day, seed), day)),
                          "__d": n_days})
    t = t.withColumn("__test", F.col("__r1") <= F.ceil(F.col("__d").cast("double") * F.lit(float(test_frac))))
    rest = Window.partitionBy("__test")
    t = t.withColumns({
        "__r2": F.row_number().over(rest.orderBy(_hash_rank(day, seed + 1), day)),
        "__n2": F.count(F.lit(1)).over(rest),
    })
    is_val = F.col("__r2") <= F.ceil(F.col("__n2").cast("double") * F.lit(float(val_frac)))
    split = F.when(F.col("__test"), "test").when(is_val, "validation").otherwise("train")
    return t.withColumn("split", split).drop("__r1", "__d", "__test", "__r2", "__n2")


def _greedy_folds(k: int):
    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["n_rows", "day"], ascending=[False, True], kind="mergesort")
        loads = [0] * k
        folds = []
        for n in pdf["n_rows"].tolist():
            f = min(range(k), key=lambda i: (loads[i], i))
            folds.append(f)
            loads[f] += int(n)
        return pd.DataFrame({"day": pdf["day"].values, "fold": folds, "n_rows": pdf["n_rows"].values})
    return assign


def day_kfold(day_counts: DataFrame, k: int = 5) -> DataFrame:
    """Put each day in one of ``k`` folds without shuffling, balancing rows per fold.

    Days are taken by row count descending (ties: earlier day) and each joins the lightest fold so
    far (ties: lowest fold). The greedy pass is sequential by nature; it runs in one task over the
    distinct-day table, which holds at most 366 rows per year of span.
    """
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("fold", T.IntegerType()),
                           T.StructField("n_rows", T.LongType())])
    return (day_counts.select("day", F.col("n_rows").cast("long"))
            .groupBy(F.lit(0).alias("__all")).applyInPandas(_greedy_folds(k), schema))


def day_blocks(days: DataFrame, k: int = 5, day: str = "day") -> DataFrame:
    """Cut ascending days into ``k`` contiguous blocks; the first ``n mod k`` get one extra day."""
    return days.select(day).distinct().withColumn("block", F.ntile(k).over(Window.orderBy(day)).cast("int"))


def rolling_origin_folds(blocks: DataFrame, k: int = 5) -> DataFrame:
    """Fold i = 1..k-1 trains on blocks 1..i and validates on block i+1, with no gap."""
    folds = blocks.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k - 1))))
    folds = folds.where(F.col("block") <= F.col("fold") + 1)
    role = F.when(F.col("block") <= F.col("fold"), "train").otherwise("validation")
    return folds.select(F.col("fold").cast("int"), "day", "block", role.alias("role"))
