"""Frame-level helpers: time-column resolution, feature inference, fixed-vocabulary one-hot, previews."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def resolve_time_column(df: DataFrame, name: str = "date") -> DataFrame:
    """Name the time column ``name``: use ``date``, else ``time``, else the first column."""
    if name in df.columns:
        return df
    source = "time" if "time" in df.columns else df.columns[0]
    return df.withColumnRenamed(source, name)


def infer_features(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Numeric and boolean columns in frame order, except the excluded ones (keys, time, label)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, (T.NumericType, T.BooleanType))]


def one_hot(df: DataFrame, col: str, vocabulary: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Replace a level column with 0/1 columns ``<prefix>_<level>`` for a fitted vocabulary.

    Levels outside the vocabulary score as all zeros; the vocabulary order is the column order.
    """
    prefix = prefix or col
    cols = {f"{prefix}_{v}": (F.col(col) == F.lit(v)).cast("int") for v in vocabulary}
    return df.withColumns(cols).drop(col)


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
