"""Documents with nearly the same word shingles, linked by exact Jaccard similarity.

Documents with the same set of shingles are one node. Nodes meet in tiles: a
tile is a band of set sizes together with a pair of smallest hashes, which two
sets share with the square of their similarity. Twenty such pairs per set leave
a link at the threshold unseen once in 10**11 cases. In a tile, signatures of
512 parity bits bound the overlap from above: each differing bit stands for at
least one shingle that only one set has. Pairs that pass are settled by
intersecting the sorted shingle arrays.

First every set is compared with at most four others: each tile names a few
heads, and of those a set meets, it takes the ones with the fewest differing bits. That links groups of near copies
without forming their pairs. What is still separate in a tile is then compared
inside tasks, block by block. A block of sets returns the links that join its
components, fewer than it has sets, however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.llm.columns import own_columns, set_aside
from lendkit.llm.graphs import components, stored
from lendkit.llm.words import BASE, SPACED, U64, Words, mix, rolling, word_slices
from lendkit.sources.tables import read_table

PAIRS, HEADS = 20, 8
BLOCK_SETS, BLOCK_SHINGLES, CHUNK = 4096, 1 << 22, 512
BLOCK = ["key", "band", "low", "high"]
BITS = [f"bits{i}" for i in range(8)]
MULTIPLIERS = mix(np.arange(1, 2 * PAIRS + 1, dtype=U64) * U64(BASE)) | U64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, joined, and each row's first position."""
    grams, sets = rolling(words.hashes, size), []
    for begin, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - begin >= size:
            sets.append(np.unique(grams[begin : end - size + 1]))
        elif end > begin:
            sets.append(mix(rolling(words.hashes[begin:end], int(end - begin)) + U64(end - begin)))
        else:
            sets.append(np.zeros(0, U64))
    return np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def _signature_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], SPACED, True):
                hashes, first = shingle_sets(words, size)
                n = np.diff(first)
                some, at = np.flatnonzero(n), first[:-1][n > 0]
                node, keys, bits = np.zeros(len(n), np.int64), np.zeros((len(n), PAIRS), np.int64), np.zeros((len(n), 512), bool)
                if len(some):
                    node[some] = np.add.reduceat(mix(hashes ^ U64(BASE)), at).view(np.int64)
                    least = [np.minimum.reduceat((hashes ^ (hashes >> U64(29))) * m, at) for m in MULTIPLIERS]
                    for i in range(PAIRS):
                        keys[some, i] = mix(least[2 * i] * U64(BASE) + least[2 * i + 1] + U64(i)).view(np.int64)
                    row = np.repeat(np.arange(len(n)), n)
                    bits = (np.bincount(row * 512 + (hashes >> U64(55)).astype(np.int64), minlength=len(n) * 512) & 1).astype(bool).reshape(len(n), 512)
                packed = np.packbits(bits, axis=1).view(np.int64)
                rows = {c: batch[c].slice(words.first_row, words.rows) for c in ("doc_id", "text_key")}
                rows |= {"n": pa.array(n.astype(np.int64)), "node": pa.array(node)}
                rows["keys"] = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * PAIRS), pa.array(keys.ravel()))
                yield pa.record_batch(rows | {b: pa.array(packed[:, i]) for i, b in enumerate(BITS)})

    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], SPACED, True):
                hashes, first = shingle_sets(words, size)
                sets = pa.LargeListArray.from_arrays(pa.array(first), pa.array(hashes.view(np.int64))).cast(pa.list_(pa.int64()))
                yield pa.record_batch({"node": batch["node"].slice(words.first_row, words.rows), "shingles": sets})

    return run


def _linked_rows(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(len(batch)):
                kept.append(similar(*(batch[c][i].values.to_numpy() for c in ("left", "right")), percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets have the Jaccard similarity."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, cut where blocks end."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        if len(rows):
            keys = np.stack([rows[c].to_numpy() for c in BLOCK])
            whole = len(rows) - int((keys == keys[:, -1:]).all(axis=0).sum())
            if whole:
                yield rows.slice(0, whole)
            kept = rows.slice(whole)
    if kept is not None and len(kept):
        yield kept


def _candidates(rows: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one block that may be similar, lie in different components and share no earlier key."""
    column = {c: rows[c].to_numpy() for c in (*BLOCK, "n", "root", "own", "part")}
    bits = [rows[c].to_numpy().view(U64) for c in BITS]
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(-1, PAIRS)
    here = (keys == column["key"][:, None]).argmax(axis=1)
    changes = np.stack([column[c][1:] != column[c][:-1] for c in BLOCK]).any(axis=0)
    block = np.append(0, np.cumsum(changes))
    crossing = column["low"] != column["high"]
    for start in range(0, len(rows), CHUNK):
        stop = min(start + CHUNK, len(rows))
        end = int(np.searchsorted(block, block[stop - 1], "right"))
        for other in range(start, end, CHUNK):
            a, b = np.arange(start, stop)[:, None], np.arange(other, min(other + CHUNK, end))[None]
            differing = sum(np.bitwise_count(word[a] ^ word[b]).astype(np.int64) for word in bits)
            total = column["n"][a] + column["n"][b]
            # common <= (total - differing) / 2 and 100 * common >= percent * (total - common)
            near = (block[a] == block[b]) & (a < b) & ((100 + percent) * (total - differing) >= 2 * percent * total)
            x, y = np.nonzero(near & (column["root"][a] != column["root"][b]) & (column["own"][a] | column["own"][b]))
            x, y = x + start, y + other
            kept = ((keys[x] == keys[y]).argmax(axis=1) == here[x]) & (~crossing[x] | (column["part"][x] != column["part"][y]))
            yield x[kept], y[kept]


def _unsettled_rows(percent: int):
    """The rows that have a candidate in their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            found = np.zeros(len(rows), bool)
            for x, y in _candidates(rows, percent):
                found[x] = found[y] = True
            yield from rows.filter(pa.array(found)).combine_chunks().to_batches()

    return run


def _joining_links(percent: int):
    """Links between components of a block, as few as join them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            nodes, sets = rows["node"].to_numpy(), rows["shingles"].combine_chunks()
            above: dict[int, int] = {}

            def top(root: int) -> int:
                while root in above:
                    root = above[root]
                return root

            links = []
            roots = rows["root"].to_pylist()
            for x, y in _candidates(rows, percent):
                for i, j in zip(x.tolist(), y.tolist()):
                    one, other = top(roots[i]), top(roots[j])
                    if one != other and similar(sets[i].values.to_numpy(), sets[j].values.to_numpy(), percent):
                        above[one] = other
                        links.append((i, j))
            a, b = (np.array([link[k] for link in links], np.int64) for k in (0, 1))
            yield pa.record_batch({"a": pa.array(nodes[a]), "b": pa.array(nodes[b])})

    return run


def _differing() -> Column:
    """Parity bits in which the nodes x and y differ."""
    return sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in BITS), F.lit(0))


def _may_link(percent: int) -> Column:
    """Whether sizes and parity bits of nodes x and y allow the similarity."""
    differing = _differing()
    total = F.col("x.n") + F.col("y.n")
    # common <= (total - differing) / 2 and 100 * common >= percent * (total - common)
    return ((100 + percent) * (total - differing) >= 2 * percent * total) & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))


def link_documents(docs: DataFrame, size: int = 4, percent: int = 85, broadcast_rows: int = 200_000) -> DataFrame:
    """The component of every document under links of ``percent`` Jaccard similarity.

    Reads ``doc_id`` and ``text``; ASCII capitals are folded and words are runs
    without ASCII white space. A text with fewer than ``size`` words is one
    shingle. Returns per input row ``doc_id, n_shingles, component_id``, the
    smallest ``doc_id`` that links reach. Null and empty texts, which have no
    shingles, keep their own id. Repeated rows share a component. The ids of
    texts to compare in full are broadcast only up to ``broadcast_rows``.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    schema = f"doc_id {id_type}, text_key long, n long, node long, keys array<long>, " + ", ".join(f"{b} long" for b in BITS)
    signed = stored(spark, texts.mapInArrow(_signature_rows(size), schema), "shingle_signatures")
    own = F.struct("doc_id", "text_key")
    nodes = signed.where("n > 0").groupBy("node").agg(F.min(own).alias("source"), *[F.first(c).alias(c) for c in ("n", "keys", *BITS)])
    band = F.floor(F.log(F.col("n")) / -F.log(F.lit(percent / 100 - 0.01)))
    nodes = stored(spark, nodes.withColumn("band", band), "shingle_nodes")
    met = Window.partitionBy("key")
    tiles = nodes.select("node", "band", "n", F.explode("keys").alias("key")).withColumn("members", F.count(F.lit(1)).over(met)).where("members > 1")
    tiles = stored(spark, tiles.drop("members"), "shingle_keys")
    facts = nodes.select("node", "n", *BITS)

    def shingles_of(used: DataFrame) -> DataFrame:
        """``node, shingles`` of some nodes, from their texts."""
        wanted = stored(spark, used.join(nodes.select("node", "source.*"), "node"), "shingle_sources")
        if wanted.count() <= broadcast_rows:
            wanted = F.broadcast(wanted)
        same = [texts["text_key"] == wanted["text_key"], texts["doc_id"].eqNullSafe(wanted["doc_id"])]
        return texts.join(wanted, same).select("node", "text").mapInArrow(_set_rows(size), "node long, shingles array<long>").dropDuplicates(["node"])

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs whose shingle sets are similar enough."""
        pairs = stored(spark, pairs.select("a", "b").distinct(), "shingle_pairs")
        found = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        left, right = found.toDF("a", "left"), found.toDF("b", "right")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_linked_rows(percent), "a long, b long")

    # The first node in each of several fixed orders.
    firsts = F.array(*[F.min(F.struct(F.xxhash64("node", F.lit(i)), "node"))["node"] for i in range(HEADS)])
    heads = tiles.groupBy("key", "band").agg(F.array_distinct(firsts).alias("heads")).where("size(heads) > 1")
    spokes = tiles.join(heads, ["key", "band"]).select("node", F.explode("heads").alias("head")).where("node <> head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    near = spokes.join(facts.alias("x"), F.col("a") == F.col("x.node")).join(facts.alias("y"), F.col("b") == F.col("y.node")).where(_may_link(percent))
    nearest = Window.partitionBy("b").orderBy("bits", "a")
    near = near.select("a", "b", _differing().alias("bits")).withColumn("turn", F.row_number().over(nearest)).where("turn <= 4")
    links = stored(spark, verified(near), "shingle_links")
    roots = components(spark, links)

    # Tiles of neighbouring bands that still hold more than one component.
    labelled = tiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    wide = labelled.select("node", "n", "root", "key", "band", F.lit(True).alias("own")).union(labelled.select("node", "n", "root", "key", F.col("band") - 1, F.lit(False)))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    split = wide.groupBy("key", "band").agg(F.min("root").alias("least"), F.max("root").alias("most"), parts.alias("parts"))
    open_tiles = wide.join(split.where("least <> most").select("key", "band", "parts"), ["key", "band"])
    # A tile too large for one block is cut into parts, and each pair of parts is a block.
    open_tiles = open_tiles.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("low"), F.greatest(p, "part").alias("high")))
    blocks = open_tiles.join(nodes.select("node", "keys", *BITS), "node").select("*", F.inline(pairs)).drop("parts")
    sorted_blocks = blocks.repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    unsettled = stored(spark, sorted_blocks.mapInArrow(_unsettled_rows(percent), blocks.schema), "shingle_blocks")
    sets = unsettled.join(shingles_of(unsettled.select("node").distinct()), "node").repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    more = stored(spark, sets.mapInArrow(_joining_links(percent), "a long, b long"), "shingle_links")
    roots = components(spark, links.union(more))

    grouped = nodes.select("node", F.col("source.doc_id").alias("least")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "component_id")
    # Rows without shingles have no node to look up.
    out = signed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 85 % of their four-word shingles in common."""
    return link_documents(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five words, 80 %): that with the smallest id.

    Repeated rows are copies of each other, so one stays. Documents without
    words are nobody's duplicates and all stay. Other columns are kept and may
    have any name.
    """
    groups = link_documents(docs, size=5, percent=80)
    kept = groups.where("n_shingles > 0 and doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = set_aside(docs).withColumn("worded", F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    again = Window.partitionBy("document.doc_id", F.xxhash64("text")).orderBy("document.doc_id")
    chosen = rows.where("worded").join(kept, F.col("document.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    chosen = chosen.withColumn("turn", F.row_number().over(again)).where("turn = 1").drop("turn")
    return chosen.unionByName(rows.where("not worded")).select(*own_columns(docs))
