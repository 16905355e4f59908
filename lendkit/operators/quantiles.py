"""Exact order statistics of many columns in a few shared passes.

No column is ever sorted as a whole.  Approximate quantiles cut each column
into ranges, one pass counts the values per range, and only the ranges that
hold a wanted position are then looked at value by value.  The cuts decide how
much is left for that last step, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import edges_below


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``column_name, value`` for each row and column, next to the columns ``keep``."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))


def exact_quantiles(values: DataFrame, parts: int = 10, ranges: int = 200) -> DataFrame:
    """``column_name, edges``: for k from 1 to ``parts - 1``, the value at position ceil(k * n / parts).

    ``values`` holds ``column_name, value``; null and NaN are left out, and n
    counts the rest.  ``edges`` ascends and names equal values once.  The
    tables joined in have one row per column or per wanted range, which is
    why they can be broadcast.
    """
    numbers = values.where(F.col("value").isNotNull() & ~F.isnan("value")).select("column_name", "value")
    cuts = numbers.groupBy("column_name").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 4 * ranges).alias("cuts")
    )
    ranged = numbers.join(F.broadcast(cuts), "column_name").select("column_name", "value", edges_below("cuts", "value", ranges).alias("range"))

    counts = ranged.groupBy("column_name", "range").agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy("column_name")
    counts = counts.withColumn("total", F.sum("n").over(column)).withColumn("upto", F.sum("n").over(column.orderBy("range")))
    positions = F.expr(f"transform(sequence(1, {parts - 1}), k -> (k * total + {parts - 1}) div {parts})")
    wanted = counts.select("column_name", "range", (F.col("upto") - F.col("n")).alias("before"), "upto", positions.alias("positions"))
    wanted = wanted.select("column_name", "range", F.expr("transform(filter(positions, p -> p > before and p <= upto), p -> p - before)").alias("positions"))

    inner = Window.partitionBy("column_name", "range").orderBy("value")
    wanted = F.broadcast(wanted.where("size(positions) > 0"))
    # Only numbers are summed up, so that tasks hash their values instead of sorting all of their rows.
    found = (
        ranged.join(wanted, ["column_name", "range"], "left_semi")
        .groupBy("column_name", "range", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(wanted, ["column_name", "range"])
        .withColumn("upto", F.sum("n").over(inner))
        .where("exists(positions, p -> p > upto - n and p <= upto)")
    )
    return found.groupBy("column_name").agg(F.array_sort(F.collect_set("value")).alias("edges"))
