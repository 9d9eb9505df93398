"""Calendar and seasonal features of a date column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(day) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(day))


def calendar_columns(day) -> dict[str, Column]:
    """``dow`` (Monday 0), ``doy`` (1 to 366) and ``month`` (1 to 12)."""
    d = _col(day)
    return {"dow": F.weekday(d), "doy": F.dayofyear(d), "month": F.month(d)}


def seasonal_columns(day) -> dict[str, Column]:
    """``doy`` with its annual angle ``2 pi doy / 365.25`` as sine and cosine."""
    doy = F.dayofyear(_col(day))
    angle = F.lit(2.0 * math.pi / 365.25) * doy
    return {"doy": doy, "sin_doy": F.sin(angle), "cos_doy": F.cos(angle)}


def meteorological_season(day) -> Column:
    """winter (Dec-Feb), spring (Mar-May), summer (Jun-Aug), autumn (Sep-Nov)."""
    m = F.month(_col(day))
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))
