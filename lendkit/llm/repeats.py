"""Removal of long word sequences that occur more than once in a corpus.

A window of ``window`` consecutive words is a repeat when the same sequence
starts at any other place, in the same text or another one. Repeats are found
by recompression: each text is a sequence of words that is shortened in
rounds, first naming runs of one word, then naming adjacent pairs whose left
and right members fall into the two halves of that round's alphabet. Names
are hashes of their content, so every task gives equal passages equal names
without a shared dictionary. Only names that Spark finds at two places can lie
in a repeat; just the windows around those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.llm.words import BASE, SPACED, U64, WORD_BASE, Words, mix, rolling, word_slices
from lendkit.sources.tables import read_table

ROUNDS = 6


def recompress(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names left after the rounds, each with the word range that decides it.

    A name depends on its own words and on the neighbours it might have merged
    with; equal word ranges therefore hold equal names wherever they stand. A
    range reaching past its text's ends is decided by the text's border.
    """
    hashes, n = words.hashes, len(words.hashes)
    row = words.row_of_word()
    begins = np.ones(n, bool)
    begins[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    row = row[start]
    before, after = words.offsets[:-1][row] - 1, words.offsets[1:][row] + 1
    names = mix(hashes[start] + (end - start).astype(U64) * U64(BASE))
    low, high = np.maximum(start - 1, before), np.minimum(end + 1, after)
    for turn in range(1, rounds + 1):
        if len(names) < 2:
            break
        left = (mix(names ^ U64(turn * WORD_BASE % 2**64)) & U64(1)).astype(bool)
        joined = row[1:] == row[:-1]
        head = np.append(left[:-1] & ~left[1:] & joined, False)
        tail = np.append(False, head[:-1])
        alone_right = ~(left | tail)
        alone_left = left & ~head
        new_low, new_high = low.copy(), high.copy()
        new_low[alone_right] = np.where(np.append(False, joined), np.append(0, low[:-1]), before)[alone_right]
        new_high[alone_left] = np.where(np.append(joined, False), np.append(high[1:], 0), after)[alone_left]
        at = np.flatnonzero(head)
        new_high[at] = high[at + 1]
        names[at] = mix(names[at] * U64(WORD_BASE) + names[at + 1])
        names, low, high, row, before, after = (x[~tail] for x in (names, new_low, new_high, row, before, after))
    return names, low, high


def _windows(words: Words, window: int) -> np.ndarray:
    """First words of all windows that lie in one text."""
    first = np.arange(max(0, len(words.hashes) - window + 1))
    row = words.row_of_word()
    return first[row[first] == row[first + window - 1]]


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A name inside every window: its hash and word range.

    Each window picks the smallest of the names that its own words decide, so
    equal windows pick equal names. A window without any, as within one long
    run, is named as a whole.
    """
    first = _windows(words, window)
    names, low, high = recompress(words)
    begin, end = np.searchsorted(low, first), np.searchsorted(high, first + window, "right")
    some = end > begin
    begin, end = begin[some], end[some]
    # Smallest name of each range, from the minima of power-of-two blocks.
    level = np.frexp(end - begin)[1] - 1
    picked = np.zeros(0, np.int64)
    ranks = np.empty(len(names), np.int64)
    ranks[np.argsort(names, kind="stable")] = np.arange(len(names))
    order = np.argsort(names, kind="stable")
    minima = ranks
    for k in range(int(level.max(initial=-1)) + 1):
        at = level == k
        picked = np.append(picked, np.minimum(minima[begin[at]], minima[end[at] - (1 << k)]))
        minima = np.minimum(minima[: -(1 << k)], minima[1 << k :]) if len(minima) > 1 << k else minima
    picked = order[np.unique(picked)]
    whole = first[~some]
    return (
        np.concatenate([names[picked], rolling(words.hashes, window)[whole]]),
        np.concatenate([low[picked], whole]),
        np.concatenate([high[picked], whole + window]),
    )


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64, copy=False))


def _place_rows(names: np.ndarray, uid: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Rows to be counted by name, where a name that is frequent here cannot fill one task.

    All places of a name found twice or more in these texts are repeats already;
    they are marked by inverted bits. Only the first keeps the name, for texts
    elsewhere to meet; the others are numbered, so they spread and compress well.
    """
    _, first, group, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    places = np.where(count[group] > 1, ~places, places)
    own = np.arange(len(names), dtype=U64)
    own[first] = names[first]
    return pa.record_batch({"name": _long(own.view(np.int64)), "uid": _long(uid), "place": _long(places)})


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uid = batch["uid"].to_numpy()
            for words in word_slices(batch["text"], SPACED, False):
                if len(words.hashes) < window:
                    continue
                names, low, high = anchors(words, window)
                row = np.searchsorted(words.offsets, low, "right") - 1
                yield _place_rows(names, uid[words.first_row + row], (low - words.offsets[row]) << 16 | (high - low))

    return run


def _ranges(lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The values of one list per row, and the first word of each value's row."""
    lists = lists.slice(words.first_row, words.rows)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(words.offsets[:-1], sizes)


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uid = batch["uid"].to_numpy()
            for words in word_slices(batch["text"], SPACED, False):
                places, base = _ranges(batch["places"], words)
                low = (places >> 16) + base
                first = _windows(words, window)
                # A window from high - window to low holds the whole anchor.
                steps = np.bincount(np.maximum(low + (places & 0xFFFF) - window, base), minlength=len(words.hashes) + 2) - np.bincount(low + 1, minlength=len(words.hashes) + 2)
                first = first[np.cumsum(steps)[first] > 0]
                row = np.searchsorted(words.offsets, first, "right") - 1
                yield _place_rows(rolling(words.hashes, window)[first], uid[words.first_row + row], first - words.offsets[row])

    return run


def _kept_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], SPACED, False):
                places, base = _ranges(batch["places"], words)
                n = len(words.hashes)
                covered = np.cumsum(np.bincount(places + base, minlength=n + 1) - np.bincount(places + base + window, minlength=n + 1))[:n] > 0
                texts = batch["text"].slice(words.first_row, words.rows)
                removed = np.diff(np.append(0, np.cumsum(covered))[words.offsets])
                kept = []
                for i, text in enumerate(texts):
                    own = (text.as_py() or "").encode().split()
                    kept.append(b" ".join(own if not removed[i] else compress(own, ~covered[words.offsets[i] : words.offsets[i + 1]])))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(words.first_row, words.rows), "n_words": _long(np.diff(words.offsets)), "n_removed": _long(removed), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def _at_two_places(rows: DataFrame) -> DataFrame:
    """Per text, the places whose name also stands somewhere else."""
    found = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("name"))).where("n > 1 OR place < 0")
    return found.groupBy("uid").agg(F.collect_list(F.greatest("place", F.bitwise_not("place"))).alias("places"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Take out every word covered by a repeated window of ``window`` words.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns one row
    per input row: ``doc_id, n_words, n_removed, kept_text`` (the words left,
    joined by one space). Null and empty texts have no words; texts shorter
    than a window lose none; repeated rows are repeats of one another; an
    empty table gives an empty result. A window may be up to 65,000 words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("uid", F.monotonically_increasing_id())
    rows = "name long, uid long, place long"
    shared = _at_two_places(texts.mapInArrow(_anchor_rows(window), rows))
    # Both joins read the texts by the same key and columns, so Spark shuffles them once.
    repeated = _at_two_places(texts.join(shared, "uid").mapInArrow(_window_rows(window), rows))
    return texts.join(repeated, "uid", "left").mapInArrow(_kept_rows(window), f"doc_id {id_type}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words lost to passages of 35 words or more that repeat, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
