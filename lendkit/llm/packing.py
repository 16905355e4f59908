"""Best-fit packing of tokenized documents into training sequences.

Which sequence a piece joins depends on its length alone. Spark counts the
pieces of each length, the driver packs those counts (at most one entry per
length, however many documents there are), and Spark deals the places out to
the pieces. Pieces over a third of the capacity fit at most twice into a
sequence, so they are matched first, largest with the largest partner that
fits; shorter ones then fill the tightest gap that takes them.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendkit.session import new_output_dir
from lendkit.sources.tables import read_table

END_OF_DOCUMENT = 1
#: Bytes of token ids that a task gathers before it hands them on.
HELD_BYTES = 1 << 22
PLACES = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


#: How word tokenizers split a text: contractions, letters, single digits, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_words(definition: str) -> bool:
    """Whether a tokenizer folds capitals, drops white space and splits by ``WORD_PATTERN``."""
    parts = json.loads(definition)
    first = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    folds = {"type": "Lowercase"} in (parts.get("normalizer") or {}).get("normalizers", [])
    return folds and first.get("pattern") == {"Regex": WORD_PATTERN} and first.get("behavior") == "Removed"


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of words between white space.

    With a tokenizer that splits words, a text's ids are those of its words,
    and most words are looked up without capitals and closing punctuation.
    Other tokenizers are given whole texts.
    """

    def __init__(self, definition: str, entries: int = 800_000) -> None:
        super().__init__()
        self.tokenizer, self.entries = Tokenizer.from_str(definition), entries
        self.model, self.by_word = self.tokenizer.model, splits_words(definition)

    def of_text(self, text: str) -> bytes:
        if self.by_word:
            return b"".join(map(self.__getitem__, text.encode().split()))
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if stem != word and stem[-1:].isalnum():
            packed = self[stem] + self[word[len(stem) :]]
        elif word.isalpha():
            # ASCII letters alone are one word to the model, which needs no preparation.
            small = word.lower()
            if small != word:
                packed = self[small]
            else:
                packed = _packed([t.id for t in self.model.tokenize(word.decode())])
        else:
            packed = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= 64:
            if len(self) >= self.entries:
                self.clear()
            self[word] = packed
        return packed


def _pieces(definition: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task: Python workers live on and would keep its words in memory.
        words, ranks = WordIds(definition), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows, docs, kept, held = [], [], [], 0
            for i, text in enumerate(batch["text"]):
                ids = words.of_text(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((piece, at // 4, length, zlib.crc32(own), part, ranks[length]))
                    ranks[length] += 1
                    docs.append(i)
                    if keep_ids:
                        kept.append(own)
                        held += len(own)
                if held >= HELD_BYTES or i + 1 == len(batch):
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 5))]
                    names = ["piece", "start", "length", "ids_crc32", "part", "part_rank"]
                    out = dict(zip(["doc_id", *names], [batch["doc_id"].take(pa.array(docs)), *columns]))
                    yield pa.record_batch(out | ({"ids": pa.array(kept, pa.binary())} if keep_ids else {}))
                    rows, docs, kept, held = [], [], [], 0

    return run


@dataclass
class _Bins:
    """Sequences filled alike: ``count`` of them from number ``first``; items are (length, per sequence, first rank)."""

    first: int
    count: int
    gap: int
    items: list[tuple[int, int, int]]

    def split(self, count: int) -> _Bins:
        """Keep the first ``count`` sequences and return the others."""
        rest = _Bins(self.first + count, self.count - count, self.gap, [(n, k, r + count * k) for n, k, r in self.items])
        self.count = count
        return rest


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n, as rows of ``PLACES``.

    The pieces of one length ranked ``first_rank`` to ``last_rank`` fill
    consecutive sequences, ``per_sequence`` in each, from ``first_offset`` on.
    """
    left, taken, sequences = {n: c for n, c in counts.items() if c}, Counter(), 0
    bins: dict[int, list[_Bins]] = {}
    gaps: list[int] = []
    done: list[_Bins] = []

    def put(group: _Bins) -> None:
        if not group.count:
            return
        if not group.gap:
            done.append(group)
            return
        if group.gap not in bins:
            insort(gaps, group.gap)
        bins.setdefault(group.gap, []).append(group)

    def take(length: int, number: int) -> int:
        rank = taken[length]
        taken[length] += number
        left[length] -= number
        return rank

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        at = bisect_right(large, capacity - n) - 1
        if at >= 0 and large[at] == n and left[n] == 1:
            at -= 1
        if at < 0:
            count, items = left[n], lambda c: [(n, 1, take(n, c))]
        elif (m := large[at]) == n:
            count, items = left[n] // 2, lambda c: [(n, 2, take(n, 2 * c))]
        else:
            count, items = min(left[n], left[m]), lambda c: [(n, 1, take(n, c)), (m, 1, take(m, c))]
        own = items(count)
        put(_Bins(sequences, count, capacity - sum(a * b for a, b, _ in own), own))
        sequences += count
        for length, _, _ in own:
            if not left[length] and length in large:
                large.remove(length)

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                count = -(-left[n] // (capacity // n))
                put(_Bins(sequences, count, capacity, []))
                sequences += count
                continue
            gap = gaps[at]
            group = bins[gap].pop()
            if not bins[gap]:
                del bins[gap], gaps[at]
            each = min(gap // n, left[n])
            put(group.split(min(group.count, left[n] // each)))
            group.items.append((n, each, take(n, each * group.count)))
            group.gap -= each * n
            put(group)

    rows = []
    for group in done + [g for groups in bins.values() for g in groups]:
        offset = 0
        for n, each, rank in group.items:
            rows.append((n, rank, rank + each * group.count - 1, each, group.first, offset))
            offset += n * each
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``text`` and place every document in a sequence of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. Each document
    ends with token 1; null and empty texts are that token alone, and repeated
    rows are packed one by one. Longer documents are cut into pieces of
    ``capacity``. Returns per piece ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and with ``keep_ids`` the ids as little-endian
    32-bit integers. The file is ``word_bpe_49k.json`` in ``TOKENIZER_DIR``
    unless given.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, part long, part_rank long" + ", ids binary" * keep_ids
    stored = new_output_dir(spark, "packed_pieces")
    # Stored once: the ranks below must not change between the count and the placing.
    docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_pieces(definition, capacity, keep_ids), schema).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # At most a few rows per possible length, whatever the number of documents.
    places = F.broadcast(spark.createDataFrame(pack_lengths(counts, capacity), PLACES))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("part_rank"))
    placed = ranked.join(places, "length").where("rank between first_rank and last_rank").withColumn("turn", F.col("rank") - F.col("first_rank"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("first_sequence + turn div per_sequence").alias("sequence_id"),
        F.expr("first_offset + turn % per_sequence * length").alias("offset"),
        *["ids"] * keep_ids,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in training sequences, with its token ids.

    Null and empty texts are the end token alone, repeated rows are packed one
    by one, and columns other than ``doc_id`` and ``text`` are left out.
    """
    return pack_documents(docs, keep_ids=True)
