"""Loose text matching key: Unicode NFC form, lower case, outer white space removed.

Spark SQL has no Unicode normalization function, so this is a vectorized
(Arrow-batched) pandas UDF.  Callers apply it to distinct values only.  The
function body is built inside :func:`loose_text` so it ships to Python
workers by value and needs no installed package there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def loose_text(col) -> Column:
    """NFC-normalized, lower-cased, outer-space-stripped text (null stays null)."""

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFC", s).lower().strip(), na_action="ignore")

    return pandas_udf(fold, "string")(col)
