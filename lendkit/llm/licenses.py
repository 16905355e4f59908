"""License phrases and notices in texts, found by voting on diagonals.

Every pair of neighbouring words is hashed and joined to the places where the
same pair stands in a license template. Pairs of one passage agree on the
diagonal "place in text minus place in template", so a diagonal with a vote
from each of a template's pairs is an exact copy. Longer notices may have words
added or left out: votes on neighbouring diagonals are merged, and a notice
counts when enough of its pairs are found within a span of about its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.llm.words import ALPHANUMERIC, rolling, word_slices
from lendkit.sources.tables import read_table

#: Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Characteristic sentences of license notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the": "gpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def _pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per few rows: the first row, words per row, and the hashes of all neighbouring words."""
    for words in word_slices(texts, ALPHANUMERIC, True):
        yield words.first_row, words.offsets, rolling(words.hashes, 2).view(np.int64)


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, pairs in _pairs(batch["text"]):
            # One pair less than words in each row; pairs across rows are left out.
            inside = np.ones(len(pairs) + 1, bool)
            inside[np.maximum(offsets[1:] - 1, 0)[np.diff(offsets) > 0]] = False
            ends = np.append(0, np.cumsum(np.maximum(np.diff(offsets) - 1, 0)))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(first, len(offsets) - 1),
                "uid": batch["uid"].slice(first, len(offsets) - 1),
                "n_words": pa.array(np.diff(offsets).astype(np.int64)),
                "pairs": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pairs[inside[: len(pairs)]])),
            })


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each template's word pairs: ``pair, template, at, size, label, exact``; as many rows as templates have words."""
    rows = []
    for template, (text, label, exact) in enumerate([(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()]):
        for _, _, pairs in _pairs(pa.array([text])):
            rows += [(int(pair), template, at, len(pairs), label, exact) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template int, at int, size int, label string, exact boolean")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, coverage: float = 0.6, drift: int = 3) -> DataFrame:
    """License labels and places per document.

    Reads ``doc_id`` and ``text``; returns one row per input row, repeated ones
    too: ``doc_id, n_words, n_base`` (all places of phrases), ``first_word,
    last_word`` (smallest and largest start of a phrase, from 0), ``base_labels,
    labels`` (distinct, sorted, comma-joined) and ``score``, the largest share
    of a template found. A notice counts from ``coverage`` of its word pairs on
    diagonals at most ``drift`` apart. Null and empty texts have no words, empty
    labels and score 0. Phrases need two words or more.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("uid"))
    pairs = texts.mapInArrow(_pair_rows, f"doc_id {id_type}, uid long, n_words long, pairs array<long>")
    placed = pairs.select("doc_id", "uid", "n_words", F.posexplode_outer("pairs").alias("place", "pair"))
    # The templates are fixed text of a few hundred words, whatever the corpus.
    votes = placed.join(F.broadcast(template_pairs(spark, phrases, notices)), "pair", "left")
    # The first pair of each text stays without a vote, so that every document has a row.
    votes = votes.where("template is not null or coalesce(place, 0) = 0")
    diagonals = votes.groupBy("uid", "doc_id", "n_words", "template", "size", "label", "exact", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("template").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high")
    )
    along = Window.partitionBy("uid", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("passage", F.sum("apart").over(along))
    passages = merged.groupBy("uid", "doc_id", "n_words", "template", "size", "label", "exact", "passage").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("start"), (F.max("high") - F.min("low") + 1).alias("span")
    )
    share = F.least(F.col("votes") / F.col("size"), F.lit(1.0))
    whole = F.col("exact") & (F.col("votes") == F.col("size"))
    notice = ~F.col("exact") & (share >= coverage) & (F.col("span") <= 1.5 * F.col("size"))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")

    return passages.groupBy("uid", "doc_id", "n_words").agg(
        F.count(F.when(whole, True)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        joined(whole).alias("base_labels"),
        joined(whole | notice).alias("labels"),
        F.coalesce(F.max(F.when(whole | notice, share)), F.lit(0.0)).alias("score"),
    ).drop("uid")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
