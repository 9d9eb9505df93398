"""Time column expressions.

Every timestamp the package stores is a UTC instant. Local calendar fields are taken in an
explicit IANA zone (a literal or a per-row column), never in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed reading times: wall-clock text with an offset, or the same text without one (UTC).
OFFSET_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
PLAIN_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(tz) -> Column:
    """A zone given as a Column, a column name, or a literal IANA name such as ``America/Chicago``."""
    if isinstance(tz, str) and ("/" in tz or tz == "UTC"):
        return F.lit(tz)
    return _col(tz)


def parse_instant(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``+HH:MM`` offset into an instant.

    Text without an offset is read as UTC. Anything else (null, empty, words, impossible dates)
    gives NULL rather than an error, so callers can quarantine it. The regular expressions admit
    only the two accepted shapes; Spark's own string-to-timestamp cast then does the parsing,
    which is several times cheaper than a pattern-driven parser.
    """
    c = _col(c)
    text = F.when(c.rlike(OFFSET_TEXT), c).when(c.rlike(PLAIN_TEXT), F.concat(c, F.lit("+00:00")))
    return text.try_cast("timestamp")


def from_epoch(c) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(_col(c))


def to_local(ts, tz) -> Column:
    """Local wall-clock time of an instant, as a timestamp rendered in UTC.

    Only use it for calendar fields and formatting: ordering by it is wrong because the autumn
    hour repeats.
    """
    return F.from_utc_timestamp(_col(ts), _zone(tz))


def local_day(ts, tz) -> Column:
    """Calendar date of an instant in a zone."""
    return F.to_date(to_local(ts, tz))


def local_midnight(day, tz) -> Column:
    """The instant at which a local calendar day starts in a zone."""
    return F.to_utc_timestamp(F.to_timestamp(_col(day)), _zone(tz))


def hours_in_local_day(day, tz) -> Column:
    """Clock hours of a local day: 23, 24 or 25 where daylight saving changes."""
    d = _col(day)
    start = F.unix_seconds(local_midnight(d, tz))
    end = F.unix_seconds(local_midnight(F.date_add(d, 1), tz))
    return ((end - start) / 3600).cast("int")


def utc_offset_seconds(ts, tz) -> Column:
    """Offset from UTC in force at an instant in a zone, in seconds."""
    return F.unix_seconds(to_local(ts, tz)) - F.unix_seconds(_col(ts))


def local_text_with_offset(ts, tz) -> Column:
    """``yyyy-MM-dd HH:mm:ss+HH:MM``: local wall-clock time with the offset in force.

    Both autumn repeated hours keep distinct text, so parsing the text returns the instant.
    """
    off = utc_offset_seconds(ts, tz)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(off)
    hh = F.lpad((mag / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(F.date_format(to_local(ts, tz), "yyyy-MM-dd HH:mm:ss"), sign, hh, F.lit(":"), mm)


def years_before(day, n: int) -> Column:
    """Calendar subtraction of whole years; 29 February falls back to 28 February."""
    return F.add_months(_col(day), -12 * n)


def time_index(start, end, step) -> Column:
    """Array of regular instants over ``[start, end)`` from epoch seconds and a step in seconds.

    ``sequence`` includes its end, so the last element is ``end - step``; explode the result to
    get one row per instant.
    """
    start, end, step = _col(start), _col(end), _col(step)
    n = F.when(step > 0, F.floor((end - start) / step).cast("long"))
    return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1),
                                     lambda i: F.timestamp_seconds(start + i * step))).otherwise(F.array())
