"""Exact nearest vectors by inner product, in three phases with one safe cutoff per query.

Queries and vectors meet in tiles of bounded size. A tile splits the components
into lists and so has one partial score per list. First each tile gives the
totals of its best entries per list; the k-th best of them all is a score that
the k-th result surely reaches. Then only entries with a list score of at least
an equal share of that cutoff can belong to the result. Their totals decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.llm.graphs import stored
from lendkit.sources.tables import read_embeddings

LISTS = 4
TILE_QUERIES, TILE_VECTORS = 512, 4096


def _matrix(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled components as whole numbers; shorter vectors end in zeros."""
    rows = values.combine_chunks()
    sizes = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(1024 * rows.flatten().to_numpy())
    return out


def _list_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Partial scores per list; exact, since larger numbers are multiplied as Python integers."""
    width = queries.shape[1]
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, width) < 2**53:
        cuts = np.linspace(0, width, LISTS + 1).astype(int)
        return [(queries[:, a:b] @ vectors[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])]
    whole = np.vectorize(int, otypes=[object])
    total = whole(queries) @ whole(vectors).T
    return [np.clip(total, -(2**63), 2**63 - 1).astype(np.int64)]


def _tile(k: int, final: bool):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int, int]] = []
        if len(queries) and len(vectors):
            width = max(max(t["embedding"].combine_chunks().value_lengths().to_pylist()) for t in (queries, vectors))
            lists = _list_scores(_matrix(queries["embedding"], width), _matrix(vectors["embedding"], width))
            total = sum(lists[1:], lists[0])
            asked, asked_id, uid, vec_id = (t[c].to_numpy() for t in (queries, vectors) for c in ("uid", "vec_id"))
            cutoffs = queries["cutoff"].to_pylist()
            for i, cutoff in enumerate(cutoffs):
                others = uid != asked[i]
                if final:
                    kept = others if cutoff is None else others & (total[i] >= cutoff) & np.any([x[i] >= cutoff / len(lists) - 1 for x in lists], axis=0)
                    at = np.flatnonzero(kept)
                else:
                    best = min(k + 1, len(uid))
                    at = np.unique(np.concatenate([np.argpartition(x[i], len(uid) - best)[-best:] for x in lists]))
                    at = at[others[at]]
                at = at[np.lexsort((uid[at], vec_id[at], ~total[i][at]))][:k]
                found += [(int(asked[i]), int(asked_id[i]), int(uid[j]), int(vec_id[j]), int(total[i][j])) for j in at]
        names = ("query", "query_id", "uid", "vec_id", "score")
        return pa.table({n: pa.array([r[j] for r in found], pa.int64()) for j, n in enumerate(names)})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Reads ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 * x). Rows with a null id, a null vector, or null or non-finite
    components take no part. Equal scores go to the smaller ``vec_id``. A
    repeated row is a row of its own; with fewer than k others, all are
    returned. Scores beyond 64 bits are cut to the largest or smallest long.
    Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = stored(spark, rows.withColumn("uid", F.monotonically_increasing_id()), "vectors")
    asked, all_rows = rows.where("asked").count(), rows.count()
    query_tiles, vector_tiles = -(-asked // TILE_QUERIES) or 1, -(-all_rows // TILE_VECTORS) or 1

    def tile(salt: int, tiles: int) -> Column:
        return F.pmod(F.xxhash64("uid", F.lit(salt)), F.lit(tiles))

    def every(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)).cast("array<long>"))

    columns = ["uid", "vec_id", "embedding"]
    right = rows.select(*columns, tile(2, vector_tiles).alias("v"), every(query_tiles).alias("q")).groupBy("q", "v")
    queries = rows.where("asked").select(*columns, tile(1, query_tiles).alias("q"))
    schema = "query long, query_id long, uid long, vec_id long, score long"

    def scored(left: DataFrame, final: bool) -> DataFrame:
        spread = left.select(*columns, "cutoff", "q", every(vector_tiles).alias("v"))
        return spread.toDF(*spread.columns).groupBy("q", "v").cogroup(right).applyInArrow(_tile(k, final), schema)

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "uid")
    best = scored(queries.withColumn("cutoff", F.lit(None).cast("long")), False).withColumn("rank", F.row_number().over(by_score))
    cutoffs = best.where(F.col("rank") <= k).groupBy("query").agg(F.max(F.when(F.col("rank") == k, F.col("score"))).alias("cutoff"))
    limited = queries.join(cutoffs, queries["uid"] == cutoffs["query"], "left")
    ranked = scored(limited, True).withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_embeddings(spark, data_dir), F.col("vec_id") % 100 == 0)
