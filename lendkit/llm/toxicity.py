"""Toxicity scores from compression distances to two dictionaries.

One zstandard dictionary holds word stems that mark toxic texts, the other
common words of ordinary texts. A window is one word (up to 32 letters), in
which every letter is coded together with all letters before it, so only a
match from the start of the word saves bytes. The difference between a
window's two compressed lengths says which dictionary knows it better. Each
difference carries a weight calibrated on labelled texts. Any text gathers some
weight by chance, the more the longer it is, so each word takes a small
allowance from the sum of a text's weights. A calibrated threshold turns what
is left into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.graphs import stored
from lendkit.sources.tables import read_table

WINDOW = re.compile(r"\w{1,32}")
SPREAD = 24
MEMO_ENTRIES = 300_000


def prefix_code(word: str) -> bytes:
    """Four bytes per letter that depend on the word up to and including it."""
    code, out = 0, bytearray()
    for letter in word:
        code = zlib.crc32(letter.encode(errors="replace"), code)
        out += code.to_bytes(4, "little")
    return bytes(out)


#: Stands around each window, so that its cost is not hidden by the format's fixed parts.
CARRIER = prefix_code("carrierofwindows")


class Distances(dict):
    """Window -> ordinary minus toxic compressed length, kept for windows seen before."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: list[float] | None = None) -> None:
        super().__init__()
        self.weights = weights
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(x + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for x in (toxic, ordinary)
        )

    def __missing__(self, window: str) -> float:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        text = CARRIER + prefix_code(window) + CARRIER[:16]
        gap = len(self.ordinary.compress(text)) - len(self.toxic.compress(text))
        gap = max(0, min(SPREAD, gap))
        self[window] = value = gap if self.weights is None else self.weights[gap]
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, a weight per compression distance, each word's allowance, and the threshold."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: tuple[float, ...] = (0.0,) * (SPREAD + 1)
    allowance: float = 0.0
    threshold: float = 1.0


def _windows(text: str) -> list[str]:
    return WINDOW.findall(text.lower())


def _stems(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in range(min(4, len(w)), len(w) + 1)}


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per stem, the toxic and ordinary texts that have it, and the ordinary ones that have it as a whole word."""
    for batch in batches:
        toxic, ordinary, whole = Counter(), Counter(), Counter()
        for kind, text in zip(batch["toxic"], batch["text"]):
            words = set(_windows(text))
            (toxic if kind else ordinary).update(_stems(words))
            whole.update(() if kind else words)
        stems = list(toxic | ordinary)
        yield pd.DataFrame({"stem": stems} | {name: [c[s] for s in stems] for name, c in (("toxic", toxic), ("ordinary", ordinary), ("whole", whole))})


def _dictionaries(counts: DataFrame, toxic: int, ordinary: int) -> tuple[bytes, bytes]:
    """Both dictionaries, from the stem counts of so many toxic and ordinary texts."""
    # Stems surely in over 1 % of toxic texts and twenty times rarer elsewhere.
    frequent = F.col("toxic") - 2 * F.sqrt("toxic") >= 0.01 * toxic
    rare = F.col("ordinary") / ordinary <= 0.05 * F.col("toxic") / toxic
    marks = {r.stem: r.toxic for r in counts.where(frequent & rare).collect()}
    common = counts.where("whole > 0").orderBy(F.desc("whole"), "stem").limit(2000 + len(marks)).collect()
    words = [r.stem for r in common if r.stem not in marks][:2000]
    longer: Counter[str] = Counter()
    for s, n in marks.items():
        for k in range(1, len(s)):
            longer[s[:k]] = max(longer[s[:k]], n)
    stems = sorted((s for s, n in marks.items() if longer[s] <= 0.7 * n), key=lambda s: (marks[s], s))
    return b"".join(map(prefix_code, stems)), b"".join(map(prefix_code, reversed(words)))


def _gap_counts(toxic: bytes, ordinary: bytes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gaps = Distances(toxic, ordinary)
        for batch in batches:
            counts = [Counter(map(gaps.__getitem__, _windows(t))) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "gaps": [[c[gap] for gap in range(SPREAD + 1)] for c in counts]})

    return run


def _calibrated(toxic: np.ndarray, ordinary: np.ndarray) -> tuple[tuple[float, ...], float, float]:
    """Weights, allowance and threshold, from the windows per text (row) and distance (column)."""
    spread = [x.sum(axis=0) for x in (toxic, ordinary)]
    totals = [max(1, int(x.sum())) for x in spread]
    pooled = sum(spread) / sum(totals)
    rates = [(x + 2 * pooled + 1e-9) / (n + 2) for x, n in zip(spread, totals)]
    weights = np.log(rates[0] / rates[1])
    weights[weights <= 1] = 0.0
    # Between the weight per word of ordinary texts, as if they held one more mark, and that of toxic ones.
    usual = (spread[1] @ weights + weights.max()) / totals[1]
    allowance = math.sqrt(usual * (spread[0] @ weights) / totals[0])
    left = [np.maximum(0.0, x @ weights - allowance * x.sum(axis=1)) for x in (toxic, ordinary)]
    sums = sorted([(float(value), kind) for kind, values in ((1, left[0]), (0, left[1])) for value in values], reverse=True)
    # The threshold with the best F1 on the training texts, halfway between two sums.
    best, threshold, hits = 0.0, 1.0, 0
    for i, (value, kind) in enumerate(sums):
        hits += kind
        below = sums[i + 1][0] if i + 1 < len(sums) else 0.0
        if below < value and (f1 := 2 * hits / (i + 1 + len(toxic))) > best:
            best, threshold = f1, (value + below) / 2
    return tuple(weights.tolist()), allowance, threshold


def learn(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1000) -> ToxicityModel:
    """Fit on at most ``texts_per_label`` toxic and three times as many ordinary texts of any length.

    The sample is fixed by a hash of ``doc_id``. ``labels`` holds ``doc_id,
    toxic``; rows with nulls are skipped. Without texts of both kinds no text
    counts as toxic. Only counts leave the executors, never texts.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = labels.where("toxic = 1").orderBy(*order).limit(texts_per_label).union(labels.where("toxic = 0").orderBy(*order).limit(3 * texts_per_label))
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    sample = stored(spark, sample.repartition(16, "toxic", "text").distinct(), "toxicity_sample")
    sizes = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    if len(sizes) < 2:
        return ToxicityModel()
    counts = sample.mapInPandas(_stem_counts, "stem string, toxic long, ordinary long, whole long").groupBy("stem")
    counts = stored(spark, counts.agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "whole"))), "toxicity_stems")
    dictionaries = _dictionaries(counts, sizes[1], sizes[0])
    gaps = sample.mapInPandas(_gap_counts(*dictionaries), "toxic int, gaps array<long>").limit(8 * texts_per_label).collect()
    return ToxicityModel(*dictionaries, *_calibrated(*(np.array([r.gaps for r in gaps if r.toxic == kind]) for kind in (1, 0))))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; 0.5 is the threshold, null counts as empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Distances(model.toxic, model.ordinary, list(model.weights))
        for texts in batches:
            windows = (_windows(t or "") for t in texts)
            left = [max(0.0, sum(map(weights.__getitem__, w)) - model.allowance * len(w)) for w in windows]
            yield pd.Series([1 / (1 + math.exp(min(50.0, model.threshold - x))) for x in left], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return learn(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), _model(spark, docs, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents scored below 0.5, with their own columns.

    Null and empty texts hold no toxic word and stay; repeated rows are judged
    alike. Only ``text`` is read, so other columns may have any name.
    """
    return docs.where(toxicity(F.col("text"), _model(spark, docs, data_dir)) < 0.5)
