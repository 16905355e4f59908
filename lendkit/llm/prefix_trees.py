"""What conversations share: the tree of their common openings.

A node stands for a sequence of first turns, and the conversations that start
with it are its members. Tokens that a node's members have in common need to be
computed once, so the tree tells what caching prefixes saves.

Totals over subtrees are rolled up in bands of fixed height. Inside a band, each
node adds to its ancestors there only. Then the roots of the bands, a much
smaller tree, are totalled, and each completed band root adds to the band above
it. With bands as high as the square root of the deepest conversation, no node
is copied more often than that, and the number of steps stays the same however
deep conversations get.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendkit.llm.graphs import stored

WORD = r"[^\x20\x09-\x0D]+"


def turn_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, high, low, words, last``: the node that each turn reaches, and one row at depth 0.

    A node is known by 128 bits: its turns are hashed together with their
    positions, and the hashes are combined along the conversation, so no
    conversation has to be gathered in one place.
    """
    start = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("high", "low", "words")])
    content = [F.col("depth"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select(
        "conv_id",
        "depth",
        F.xxhash64(F.lit(1), *content).alias("high"),
        F.xxhash64(F.lit(2), *reversed(content)).alias("low"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"),
    )
    along = Window.partitionBy("conv_id").orderBy("depth")
    combined = {c: F.bit_xor(c).over(along.rowsBetween(Window.unboundedPreceding, 0)) for c in ("high", "low")}
    return start.unionByName(hashed).select("conv_id", "depth", combined["high"].alias("high"), combined["low"].alias("low"), "words", F.lead("depth").over(along).isNull().alias("last"))


def _nodes(steps: DataFrame, height: int) -> DataFrame:
    """One row per node: members, and the nodes on its way up within its band and from band to band."""
    key = F.struct("depth", "high", "low")
    along = Window.partitionBy("conv_id").orderBy("depth")
    root = F.col("depth") % height == 0
    above = F.collect_list(key).over(along.rowsBetween(-height, -1))
    chain = F.collect_list(F.when(root, key)).over(along.rowsBetween(Window.unboundedPreceding, 0))
    # Inside a band the way ends at the band's root; a band root's way leads through the whole band above.
    way = F.when(root, above).otherwise(F.slice(above, -(F.col("depth") % height), F.col("depth") % height))
    placed = steps.select("conv_id", "words", "last", key.alias("node"), way.alias("way"), F.when(root, chain).alias("chain"))
    return placed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"),
        F.min("last").alias("childless"),
        F.first("way").alias("way"),
        F.first("chain").alias("chain"),
    )


def prefix_tree(steps: DataFrame) -> DataFrame:
    """One row per node of the tree that ``turn_steps`` describe.

    Returns ``node`` (its key), ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included) and
    ``saved_tokens`` (words of last turns, counted for each member but one,
    summed over the subtree). Without conversations there is no node.
    """
    spark = steps.sparkSession
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    height = max(4, math.isqrt(deepest) + 1)
    nodes = stored(spark, _nodes(steps, height), "prefix_nodes")
    own = [F.col("childless").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")]
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    is_root = F.col("node.depth") % height == 0

    itself = F.array("node")
    way = F.when(is_root, itself).otherwise(F.concat("way", itself))
    in_band = stored(spark, nodes.select(F.explode(way).alias("node"), *own).groupBy("node").agg(*sums), "prefix_bands")
    roots = nodes.where(is_root).select("node", "way", "chain")
    complete = in_band.join(roots.select("node", "chain"), "node").select(F.explode("chain").alias("node"), "n_leaves", "saved_tokens").groupBy("node").agg(*sums)
    raised = complete.join(roots.select("node", "way"), "node").select(F.explode("way").alias("node"), "n_leaves", "saved_tokens")

    parent = F.element_at("way", -1)
    children = nodes.where("node.depth > 0").select(parent.alias("node"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.lit(1).alias("n_children"))
    parts = in_band.unionByName(raised).withColumn("n_children", F.lit(0)).unionByName(children)
    totals = parts.groupBy("node").agg(*sums, F.sum("n_children").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.select("node", "conv_id", "n_convs", F.try_element_at("way", F.lit(-1)).alias("parent")).join(totals, "node").join(parents, "parent", "left")
    return found.select("node", "conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from parts sorted by node and id."""
    node, digest = None, hashlib.sha256()
    rows: list[tuple] = []
    for batch in batches:
        for *key, ids in zip(*(batch[c].to_pylist() for c in ("depth", "high", "low", "ids"))):
            if key != node:
                if node is not None:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_batch(rows)
        rows = []
    if node is not None:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = {"depth": pa.int32(), "high": pa.int64(), "low": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def end_digests(steps: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids, in order and comma-joined, of conversations that end at a node.

    Ids are joined in small ranges first, so the one task that must read all of a
    node's ids in order gets them in few rows, and never holds them together.
    """
    ends = steps.where("last").groupBy("depth", "high", "low", F.shiftright("conv_id", 10).alias("range"))
    parts = ends.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    dealt = parts.repartition("depth", "high", "low").sortWithinPartitions("depth", "high", "low", "range")
    found = dealt.select("depth", "high", "low", "ids").mapInArrow(_digests, "depth int, high long, low long, ends_sha256 string")
    return found.select(F.struct("depth", "high", "low").alias("node"), "ends_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of conversations, with a digest of those that end at each node.

    ``turns`` holds ``conv_id, depth, role, text`` with depths from 1 without
    gaps; null roles and texts count as empty. ``conversations`` names every
    ``conv_id``, also those without turns, which end at the root. Repeated ids
    are one conversation. Other columns are ignored.
    """
    steps = stored(turns.sparkSession, turn_steps(turns, conversations), "prefix_steps")
    nothing = hashlib.sha256().hexdigest()
    return prefix_tree(steps).join(end_digests(steps), "node", "left").drop("node").fillna(nothing, ["ends_sha256"])
