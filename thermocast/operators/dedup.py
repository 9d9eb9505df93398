"""Keep one row per key: the winner by an ordering of tie-break columns.

Implemented as ``groupBy(keys).agg(max(struct(order..., payload...)))`` rather than a
``row_number`` window: the aggregate combines partially on the map side, so a hot key costs one
partial row per task before the shuffle instead of a sort of all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` items may be columns (for example a negated id to prefer the smallest) or names.
    ``payload`` lists the columns to keep (default: all non-key columns). The remaining payload
    fields break any leftover ties deterministically.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order_cols)] + [F.col(c) for c in payload]
    best = F.max(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def distinct_copies(df: DataFrame, keys: Sequence[str], pick_smallest: str | None = None,
                    payload: Sequence[str] | None = None) -> DataFrame:
    """Collapse copies that share ``keys``, reporting the smallest ``pick_smallest`` id."""
    order = [-F.col(pick_smallest)] if pick_smallest else []
    return latest_per_key(df, keys, order, payload)
