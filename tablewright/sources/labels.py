"""Code-label dictionaries from the label description file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import split_code_label

# Line ranges (1-based, inclusive) of the two sections of the label file.
COUNTRY_LINES = (11, 245)
VISA_LINES = (1047, 1049)


def label_dictionary(
    lines: DataFrame, first: int, last: int, code_name: str, label_name: str
) -> DataFrame:
    """Parse lines ``first``..``last`` of a (line_no, text) table into (code double, label).

    One row per line in the range.  The result has at most ``last - first + 1``
    rows, which is what makes it safe to broadcast.
    """
    code, label = split_code_label("text")
    return lines.where(F.col("line_no").between(first, last)).select(
        code.alias(code_name), label.alias(label_name)
    )
