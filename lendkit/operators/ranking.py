"""Positions in a total order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendkit.sources.sinks import sink_table


def with_positions(df: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """Add ``position``, counted from 1 in the given order, which must have no ties.

    Rows are dealt into ranges of the order and stored in the new folder
    ``path``.  Each range is then numbered by itself, from where the ranges
    before it end.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sink_table(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    starts = stored.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = stored.withColumn("_within", within).join(F.broadcast(starts), "_range")
    return numbered.withColumn("position", F.col("_start") + F.col("_within")).drop("_range", "_start", "_within")
