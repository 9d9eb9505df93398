"""Row-based window features over ordered series.

Every frame counts rows, not time. Two rolling conventions exist and must not be mixed:

* ``rolling_mean`` / ``rolling_std`` include the current row and need a full frame of N values;
* ``prior_rolling_mean`` / ``prior_rolling_sum`` exclude the current row and accept any values.

Build all expressions of one table in a single ``select`` so Catalyst plans one shuffle, one sort
and one Window node for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def lag_columns(w: WindowSpec, cols: Iterable[str], lags: Iterable[int],
                name: str = "{c}_lag{n}") -> dict[str, Column]:
    """``<c>_lag<L>``: the value L rows earlier."""
    return {name.format(c=c, n=n): F.lag(c, n).over(w) for c in cols for n in lags}


def lead_column(w: WindowSpec, col: str, horizon: int = 1) -> Column:
    """The value ``horizon`` rows later."""
    return F.lead(col, horizon).over(w)


def rolling_mean(w: WindowSpec, col: str, n: int) -> Column:
    """Mean of the last n rows including the current one; NULL unless all n are present."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(f) == n, F.avg(col).over(f))


def rolling_std(w: WindowSpec, col: str, n: int) -> Column:
    """Sample deviation of the last n rows including the current one; NULL unless all present."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(f) == n, F.stddev_samp(col).over(f))


def prior_rolling_mean(w: WindowSpec, col: str, n: int) -> Column:
    """Mean of non-null values among the previous n rows, excluding the current one."""
    return F.avg(col).over(w.rowsBetween(-n, -1))


def prior_rolling_sum(w: WindowSpec, col: str, n: int) -> Column:
    """Sum over the previous n rows, excluding the current one; NULL on a series' first row."""
    return F.sum(col).over(w.rowsBetween(-n, -1))


def joined_stretches(sizes: Iterable[int]) -> dict[int, list[tuple[int, int]]]:
    """How each stretch of rows is joined from shorter ones: ``{rows: [(rows of a part, rows after it), ...]}``, shortest first.

    7 rows are the last 4 and the 3 before them, 14 are twice 7, and 30 twice 14 and 2.
    """
    plan, known, needed = {1: []}, [1], set(sizes)
    for size in sorted({2, 3, 4, *sizes} - {1}):
        plan[size], left = [], size
        while left:
            part = 1 if size <= 4 else max(k for k in known if k <= left)
            plan[size].append((part, size - left))
            left -= part
        known.append(size)
    for size in reversed(known):
        if size in needed:
            needed.update(part for part, _ in plan[size])
    return {size: plan[size] for size in known if size in needed}


def rows_earlier(values: np.ndarray, n: int) -> np.ndarray:
    """``values`` as they were ``n`` places earlier on the last axis; NaN before the first."""
    moved = np.full_like(values, np.nan)
    moved[..., n:] = values[..., :max(values.shape[-1] - n, 0)]
    return moved


def rolling_moments(values: np.ndarray, sizes: Sequence[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The mean and sample deviation of the last n values at each place of the last axis, by n.

    It joins the moments of shorter stretches as :func:`with_rolling_moments` does, for rows that a task holds as arrays.
    """
    mean, spread = {1: values}, {}
    for size, parts in joined_stretches(sizes).items():
        if size > 1:
            means = [(part, rows_earlier(mean[part], at) if at else mean[part]) for part, at in parts]
            mean[size] = sum(part * m for part, m in means) / size
            spread[size] = sum(part * (m - mean[size]) * (m - mean[size]) for part, m in means)
            for part, at in parts:
                if part > 1:
                    spread[size] = spread[size] + (rows_earlier(spread[part], at) if at else spread[part])
    return {n: (mean[n], np.sqrt(spread[n] / (n - 1))) for n in sizes}


def with_rolling_moments(df: DataFrame, w: WindowSpec, cols: Sequence[str], sizes: Sequence[int]) -> DataFrame:
    """Add the mean ``<c>_roll<n>`` and sample deviation ``<c>_std<n>`` of the last n rows, NULL unless all n are present.

    A sliding frame would read n rows for each row. Instead, the moments of n rows are joined from those
    of shorter stretches that ended earlier (see :func:`joined_stretches`). The work per row doesn't grow
    with n. Moments are only ever added, never differenced, so no digits are lost where a series barely
    moves. All steps share one sort.
    """
    plan = joined_stretches(sizes)
    # SQL text builds these many small sums far faster than column objects do.
    name = lambda kind, c, size, at: f"`{c}`" if size == 1 and not at else f"`__{c}_{kind}{size}_{at}`" if at else f"`__{c}_{kind}{size}`"
    ready: set[tuple[int, int]] = set()
    for group in [[k for k in plan if 1 < k <= 4], *[[k] for k in plan if k > 4]]:
        parts = sorted({part for size in group for part in plan[size] if part[1]} - ready)
        ready.update(parts)
        earlier = [F.lag(name(kind, c, part, 0).strip("`"), at).over(w).alias(name(kind, c, part, at).strip("`"))
                   for part, at in parts for c in cols for kind in ("m", "s") if kind == "m" or part > 1]
        df = df.select("*", *earlier) if earlier else df
        means, spreads = [], []
        for c in cols:
            for size in group:
                mean = name("m", c, size, 0)
                means.append(f"({' + '.join(f'{part} * {name("m", c, part, at)}' for part, at in plan[size])}) / {size}D AS {mean}")
                away = [f"{part} * ({name('m', c, part, at)} - {mean}) * ({name('m', c, part, at)} - {mean})" for part, at in plan[size]]
                inner = [name("s", c, part, at) for part, at in plan[size] if part > 1]
                spreads.append(f"{' + '.join(away + inner)} AS {name('s', c, size, 0)}")
        df = df.selectExpr("*", *means).selectExpr("*", *spreads)
    kept = [c for c in df.columns if not c.startswith(tuple(f"__{c}_" for c in cols))]
    return df.selectExpr(*[f"`{c}`" for c in kept], *[text for c in cols for n in sizes for text in (
        f"{name('m', c, n, 0)} AS `{c}_roll{n}`", f"sqrt({name('s', c, n, 0)} / {n - 1}) AS `{c}_std{n}`")])
