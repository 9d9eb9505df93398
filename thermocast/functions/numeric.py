"""Numeric parsing and math expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (no exponent, no words).
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A whole-number code, optionally written with a zero fraction such as ``3.0``.
WHOLE_TEXT = r"^[+-]?\d+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed decimal text to DOUBLE; empty, ``NaN``, letters or ``1d`` give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_code(c) -> Column:
    """Trimmed whole-number text (``3`` or ``3.0``) to SMALLINT; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("double").try_cast("smallint"))


def nan_to_null(c) -> Column:
    """NaN is a missing value: Spark aggregates would otherwise propagate or count it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def whole_code(c) -> Column:
    """A numeric code that is a whole number, as SMALLINT; fractions and NaN give NULL."""
    c = nan_to_null(_col(c).cast("double"))
    return F.when(c == F.floor(c), c.try_cast("smallint"))


def code_label(c) -> Column:
    """The label of a code: the whole number as text, or ``nan`` when missing."""
    return F.coalesce(_col(c).cast("long").cast("string"), F.lit("nan"))


# Abramowitz and Stegun 7.1.26 coefficients for erf; absolute error below 1.5e-7.
_ERF_P = 0.3275911
_ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_cdf(z) -> Column:
    """Standard normal distribution function, as a JVM-side expression (error below 1e-7)."""
    z = _col(z)
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_ERF_P) * x)
    poly = F.lit(0.0)
    for a in reversed(_ERF_A):
        poly = (poly + F.lit(a)) * t
    erf_abs = F.lit(1.0) - poly * F.exp(-x * x)
    erf = F.when(z < 0, -erf_abs).otherwise(erf_abs)
    return F.lit(0.5) * (F.lit(1.0) + erf)


def positive_part(c) -> Column:
    """max(c, 0), NULL when c is NULL (``greatest`` alone would turn NULL into 0)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))
