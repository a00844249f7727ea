"""Text parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a `code = label` line before splitting: single and
# double quotes, space, tab, carriage return and line feed.
CODE_LABEL_DELETED = "'\" \t\r\n"


def split_code_label(line) -> tuple[Column, Column]:
    """Parse a ``code = 'label'`` line into (double code, label).

    Quotes, spaces, tabs and line breaks are deleted, then the text is split on
    '='.  The code is the first part read as a number (null when not numeric),
    the label the second part (null when absent); further parts are ignored.
    """
    t = F.col(line) if isinstance(line, str) else line
    parts = F.split(F.translate(t, CODE_LABEL_DELETED, ""), "=")
    code = F.get(parts, 0).try_cast("double")
    label = F.get(parts, 1)
    return code, label
