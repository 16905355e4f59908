"""Jobs over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkit.operators.vectors import distances_to_probe
from lendkit.sources.tables import read_embeddings


def vector_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every embedding to the one with the smallest id."""
    return distances_to_probe(read_embeddings(spark, data_dir).select("vec_id", "embedding"))
