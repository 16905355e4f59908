"""Euclidean distances between embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def euclidean_distance(a: Column, b: Column) -> Column:
    """Distance between two numeric arrays, computed in double precision.

    Null when either array, or any element, is null.  Arrays of different
    lengths stop the job with an error rather than being padded.
    """
    da = F.transform(a, lambda x: x.cast("double"))
    db = F.transform(b, lambda x: x.cast("double"))
    squares = F.zip_with(da, db, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
    checked = F.when(
        F.size(a) != F.size(b),
        F.raise_error(F.lit("embeddings of different length cannot be compared")).cast("double"),
    ).otherwise(F.sqrt(total))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(checked)


def distances_to_probe(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Distance from every vector to the probe, the vector with the smallest id.

    The probe is a scalar subquery: Spark evaluates it once and hands the
    single vector to every task, so no join or cross product is planned.
    It is attached as a column first because Spark evaluates subqueries
    outside the array functions that compute the distance.
    """
    probe = vectors.agg(F.min_by(vec_col, id_col)).scalar()
    with_probe = vectors.select(id_col, vec_col, probe.alias("_probe"))
    return with_probe.select(id_col, euclidean_distance(F.col(vec_col), F.col("_probe")).alias("distance"))
