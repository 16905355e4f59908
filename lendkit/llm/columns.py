"""Small building blocks for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def set_aside(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as one struct, ``document``, so that their names clash with no result."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken back from a table made by ``set_aside``."""
    return [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
