"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables below this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension only after checking its size; otherwise leave it to a shuffle join.

    The check counts the (already projected) rows, which for a dimension scan is cheap. Adaptive
    execution can still turn the shuffle join into a broadcast at run time if the measured side
    turns out small.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, cols):
    """Join condition treating NULL as equal to NULL (open band bounds, for example)."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
