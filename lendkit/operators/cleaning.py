"""Missing-value handling for model preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC_FILL = -1
TEXT_FILL = "-1"


def fill_missing(df: DataFrame, numeric: int = NUMERIC_FILL, text: str = TEXT_FILL) -> DataFrame:
    """Replace null and NaN in numeric columns with ``numeric`` and null text with ``text``.

    Empty text is a value and stays as it is.  Dates and other types are
    left untouched.  Column order and types are unchanged.
    """
    numeric_cols = [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType))
    ]
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = df
    if numeric_cols:
        out = out.fillna(numeric, subset=numeric_cols)
    if text_cols:
        out = out.fillna(text, subset=text_cols)
    return out
