"""Column expressions, all native Spark SQL functions (no Python UDFs)."""

from tablewright.functions.time import (
    calendar_parts,
    epoch_exact,
    epoch_rounded,
    epoch_truncated,
    weekday_number,
)
from tablewright.functions.keys import hash_key
from tablewright.functions.numeric import exact_decimal, int_or_null, truncate_decimal
from tablewright.functions.text import split_code_label

__all__ = [
    "calendar_parts",
    "epoch_exact",
    "epoch_rounded",
    "epoch_truncated",
    "weekday_number",
    "hash_key",
    "exact_decimal",
    "int_or_null",
    "truncate_decimal",
    "split_code_label",
]
