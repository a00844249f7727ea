"""Numeric coercions with explicit rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(x, precision: int = 38, scale: int = 18) -> Column:
    """A double as the exact decimal of its shortest text form (0.1 -> 0.1, not 0.1000000000000000055)."""
    return _col(x).cast(f"decimal({precision},{scale})")


def truncate_decimal(x, scale: int, precision: int = 18) -> Column:
    """Cut a number toward zero to ``scale`` decimals (200.9 -> 200 at scale 0, -200.9 -> -200).

    Doubles are first taken as the exact decimal of their text form, so 234.49361
    keeps all five decimals at scale 6.
    """
    d = exact_decimal(x)
    cut = F.when(d < 0, F.ceil(d, F.lit(scale))).otherwise(F.floor(d, F.lit(scale)))
    return cut.cast(f"decimal({precision},{scale})")


def int_or_null(text, type_name: str = "int") -> Column:
    """Digits text as an integer; empty text gives null.  Other bad text fails the job."""
    t = _col(text)
    return F.nullif(t, F.lit("")).cast(type_name)
