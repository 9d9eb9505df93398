"""Day spines: make every calendar day of a series present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def densify_days(daily: DataFrame, keys: Sequence[str], day: str = "day", fill: dict | None = None) -> DataFrame:
    """Insert the missing days between each key's first and last day.

    One pass, no spine join: each observed day also emits the empty days up to the next observed
    day (``lead`` over the key's days, then ``posexplode``). Inserted days carry NULL in every
    other column except those in ``fill`` (for example a total of 0 or a count of 0).
    """
    keys = list(keys)
    fill = fill or {}
    values = [c for c in daily.columns if c not in keys and c != day]
    nxt = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    staged = daily.withColumn("__next", nxt)
    gap = F.when(F.datediff("__next", day) > 1, F.sequence(F.date_add(day, 1), F.date_sub("__next", 1)))
    days = F.concat(F.array(F.col(day)), F.coalesce(gap, F.array().cast("array<date>")))
    rows = staged.select(*keys, F.posexplode(days).alias("__i", "__day"), *values)
    own = F.col("__i") == 0
    out = [F.when(own, F.col(c)).otherwise(F.lit(fill[c]) if c in fill else F.lit(None)).cast(
        daily.schema[c].dataType).alias(c) for c in values]
    return rows.select(*keys, F.col("__day").alias(day), *out)
