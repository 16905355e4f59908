"""SQL over a DataFrame: register it under a name and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, query: str, name: str = "loan") -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` over it.

    The view is a name for the plan, not a copy: the query is optimised
    together with ``df``, so filters and column choices still reach the scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
