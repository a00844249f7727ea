"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the columns' text concatenated with no separator.

    Any null input gives a null key.  Timestamps are rendered with ``cast(... as
    string)`` ('yyyy-MM-dd HH:mm:ss' for whole seconds), which does not depend on
    the session time zone for ``timestamp_ntz`` values.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.md5(F.concat(*parts))
