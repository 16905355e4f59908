"""Connected components of a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.session import new_output_dir


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, which ends their lineage."""
    path = new_output_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link nodes to the smallest node next to them; either their larger or their smaller neighbours."""
    pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    if both_ways:
        moved = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
    else:
        moved = pairs.join(least, "a").select("b", "m").union(least).toDF("a", "b")
    return moved.where("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` of every node with an edge (columns ``a, b``); the root is its component's smallest node.

    Every round hangs nodes under smaller ones until only stars are left; a
    chain of n nodes takes about log(n) rounds. Edges to oneself are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        edges = stored(spark, _to_smallest(_to_smallest(edges, True), False), "component_links")
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
