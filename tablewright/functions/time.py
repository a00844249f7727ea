"""Epoch-millisecond conversions and calendar parts.

All conversions add an interval to a zone-less epoch literal, so the result is
the UTC wall-clock time as ``timestamp_ntz`` whatever the session time zone is
(``timestamp_millis`` would shift with the session zone).  Rounding and
truncation use exact integer arithmetic on the milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def epoch_exact(ms) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_truncated(ms) -> Column:
    """Epoch milliseconds cut down to the whole second (23:59:59.700 -> 23:59:59)."""
    m = _col(ms)
    return F.timestamp_add("MILLISECOND", m - F.pmod(m, F.lit(1000)), _epoch())


def epoch_rounded(ms) -> Column:
    """Epoch milliseconds rounded half up to the nearest second (23:59:59.500 -> next day)."""
    m = _col(ms) + F.lit(500)
    return F.timestamp_add("MILLISECOND", m - F.pmod(m, F.lit(1000)), _epoch())


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday_number(ts, convention: str) -> Column:
    """Weekday number: ``monday0`` (Mon 0..Sun 6), ``sunday0`` (Sun 0..Sat 6) or ``sunday1`` (Sun 1..Sat 7)."""
    t = _col(ts)
    if convention == "monday0":
        return F.weekday(t)
    if convention == "sunday0":
        return F.dayofweek(t) - 1
    if convention == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")
