"""Spelling variants: words one edit apart, grouped under the commonest of them.

Words are compared in blocks of adjacent lengths. With a word's letters counted
in 32 places, one inserted, deleted or replaced letter moves the counts by a
squared distance of at most two, and a matrix product gives the distances of a
whole block at once. Pairs that close are then verified letter by letter.

One edit leaves the first or the last half of the shorter word as it was, so a
block holds only words that share such a half. Blocks of more than ``TILE``
words are cut into tiles, and each pair of tiles is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.llm.graphs import stored
from lendkit.llm.words import BASE, U64, Words, mix, word_slices

TILE, CHUNK, PLACES, SHORT = 4096, 1024, 32, 40

#: Bytes of ASCII letters and, in UTF-8, of the letters from U+00C0 to U+00FF.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), 0xC3]] = True
SMALL = np.arange(256, dtype=np.uint8)
SMALL[0x41:0x5B] += 0x20


def _without_other_signs(texts: pa.Array) -> pa.Array:
    """The texts with blanks for all characters beyond ASCII but U+00C0 to U+00FF, byte for byte."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    signs = np.frombuffer(data, np.uint8)
    kept = signs == 0xC3
    kept[1:] |= kept[:-1].copy()
    cleaned = np.where(kept | (signs < 0x80), signs, np.uint8(0x20))
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(cleaned), None, 0, texts.offset)


def _distinct_words(words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, small-letter spelling and number of each distinct word of each row."""
    row = words.row_of_word()
    _, first, n = np.unique(mix(words.hashes + row.astype(U64) * U64(BASE)), return_index=True, return_counts=True)
    starts, size = words.starts[first], words.ends[first] - words.starts[first]
    offsets = np.append(0, np.cumsum(size))
    spelled = SMALL[words.data[np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])]]
    strings = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spelled))
    return row[first], strings, n


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: the words of every whole text, ASCII capitals made small.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF. Null and
    empty texts have none; repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(_without_other_signs(batch["text"]), LETTERS, True):
                rows, spelled, n = _distinct_words(words)
                ids = batch["doc_id"].take(pa.array(rows + words.first_row))
                yield pa.record_batch({"doc_id": ids, "word": spelled.cast(pa.string()), "n": pa.array(n)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, word string, n long")


def _one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


class _Block:
    """Consecutive rows of blocks, as arrays that can be compared chunk by chunk."""

    def __init__(self, rows: pa.Table) -> None:
        self.words = rows["word"].to_pylist()
        self.n = rows["n"].to_numpy()
        self.shorter, self.half, self.last, self.tile = (rows[c].to_numpy() for c in ("shorter", "half", "last", "tile"))
        pairs = rows["low"].to_numpy(), rows["high"].to_numpy()
        self.crossing = pairs[0] != pairs[1]
        keys = np.stack([self.shorter, self.half, self.last.astype(np.int64), *pairs])
        self.block = np.append(0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        signs = np.frombuffer("".join(self.words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = np.array([len(w) for w in self.words])
        row = np.repeat(np.arange(len(self.words)), self.size)
        # Squares of longer words' counts need double precision.
        kind = np.float32 if self.size.max(initial=0) < 4096 else np.float64
        self.counts = np.bincount(row * PLACES + signs % PLACES, minlength=len(self.words) * PLACES).reshape(-1, PLACES).astype(kind)
        self.squares = (self.counts**2).sum(axis=1)
        at = np.arange(len(signs)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.forward, self.backward = (np.zeros((len(self.words), SHORT), np.uint32) for _ in range(2))
        near = at < SHORT
        self.forward[row[near], at[near]] = signs[near]
        at = np.repeat(self.size, self.size) - 1 - at
        near = at < SHORT
        self.backward[row[near], at[near]] = signs[near]

    def close(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows from two chunks whose letter counts differ by a squared distance of at most two."""
        distance = self.squares[a, None] + self.squares[None, b] - 2 * (self.counts[a] @ self.counts[b].T)
        x, y = np.nonzero((distance <= 2) & (self.block[a, None] == self.block[None, b]))
        x, y = x + a.start, y + b.start
        # Pairs of the longer length meet in another block, pairs within a tile in that tile's own.
        kept = (x < y) & (np.minimum(self.size[x], self.size[y]) == self.shorter[x]) & (~self.crossing[x] | (self.tile[x] != self.tile[y]))
        return x[kept], y[kept]

    def verified(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which pairs are one edit apart, leaving out those that a block of first halves has too."""
        longest = np.maximum(self.size[x], self.size[y])
        ahead, behind = (np.where((m[x] != m[y]).any(axis=1), (m[x] != m[y]).argmax(axis=1), SHORT) for m in (self.forward, self.backward))
        near = ahead + behind >= longest - 1
        for i in np.flatnonzero(longest > SHORT):
            one, other = self.words[x[i]], self.words[y[i]]
            near[i] = _one_edit_apart(one, other)
            ahead[i] = len(one) if one[: self.shorter[x[i]] // 2] == other[: self.shorter[x[i]] // 2] else 0
        return near & ~(self.last[x] & (ahead >= self.shorter[x] // 2))


def _near_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs among whole blocks, once for either word."""
    block = _Block(rows)
    for start in range(0, len(rows), CHUNK):
        stop = min(start + CHUNK, len(rows))
        end = int(np.searchsorted(block.block, block.block[stop - 1], "right"))
        for other in range(start, end, CHUNK):
            x, y = block.close(slice(start, stop), slice(other, min(other + CHUNK, end)))
            near = block.verified(x, y)
            a, b = np.append(x[near], y[near]), np.append(y[near], x[near])
            if len(a):
                yield pa.record_batch({"word": rows["word"].take(pa.array(a)).combine_chunks(), "near": rows["word"].take(pa.array(b)).combine_chunks(), "near_n": pa.array(block.n[b])})


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows sorted by block; a block may go on in the next batch."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        keys = rows.select(["shorter", "half", "last", "low", "high"])
        end = len(rows)
        if end == 0:
            continue
        same = np.ones(end, bool)
        for column in keys.columns:
            values = column.to_numpy()
            same &= values == values[-1]
        whole = end - int(same.sum())
        if whole:
            yield from _near_rows(rows.slice(0, whole))
        kept = rows.slice(whole)
    if kept is not None and len(kept):
        yield from _near_rows(kept)


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word, near, near_n`` for all words that differ by one edit, in both directions.

    ``words`` holds distinct words and their counts ``n``.
    """
    size = F.length("word")
    roles = F.array(*[F.struct((size - less).alias("shorter"), F.lit(last).alias("last")) for less in (0, 1) for last in (False, True)])
    halves = words.select("word", "n", F.inline(roles))
    cut = F.expr("shorter div 2")
    half = F.when(F.col("last"), F.expr("right(word, shorter div 2)")).otherwise(F.substring("word", F.lit(1), cut))
    key = ["shorter", "last", "half"]
    halves = halves.select("word", "n", "shorter", "last", F.xxhash64(half).alias("half"))
    tiles = halves.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"), F.count(F.lit(1)).alias("members")).where("members > 1")
    placed = halves.join(tiles, key).withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")))
    dealt = placed.select("word", "n", *key, "tile", F.inline(pairs))
    block = [*key, "low", "high"]
    return dealt.repartition(*block).sortWithinPartitions(*block).mapInArrow(_near_pairs, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, least_length: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """The words that a corpus uses in more than one spelling, and the form each belongs to.

    ``words`` holds ``word, n``, with any number of rows per word; their sum is
    the word's count. Words of under ``least_length`` letters or ``least_n``
    occurrences, and null ones, are left out. A word's ``form`` is its commonest
    near word (ties: first in code-point order) if that is ``ratio`` times as
    common, else null. ``root`` follows the forms to the last. Also returns
    ``n``, the number of near words ``n_near``, and the form's count ``form_n``.
    """
    spark = words.sparkSession
    known = words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n)
    known = stored(spark, known, "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = known.join(found, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(spark, forms, "spelling_forms")
    # Each round doubles the number of forms that a root has been followed through.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
