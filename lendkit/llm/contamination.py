"""Benchmark passages in training documents, found by winnowing.

Of every six neighbouring 8-word hashes a text keeps the smallest. Two texts
that share 13 words share six such hashes and so keep a common one, which makes
the join of kept hashes complete for passages of that length. Its hits are then
extended: all 13-word windows of the matched items are looked up in the
document. Items of fewer words are one window each and joined as a whole.
Everything is a column expression or a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.columns import bound, own_columns, set_aside
from lendkit.sources.tables import read_table

WINDOW, GRAM = 13, 8
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, ASCII capitals folded; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.array_remove(F.split(folded, BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))


def grams(words: Column, size: Column | int) -> Column:
    """A hash of each run of ``size`` words."""
    size = F.lit(size) if isinstance(size, int) else size
    places = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(F.size(words) >= size, F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(F.array().cast("array<bigint>"))


def kept_hashes(words: Column) -> Column:
    """The smallest of every six neighbouring 8-word hashes, each value once."""
    near = WINDOW - GRAM + 1

    def smallest(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(hashes) - near + 1)
        return F.when(F.size(hashes) >= near, F.array_distinct(F.transform(places, lambda i: F.array_min(F.slice(hashes, i, near))))).otherwise(F.array().cast("array<bigint>"))

    return bound(grams(words, GRAM), smallest)


def find_contamination(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = 200_000) -> DataFrame:
    """Words of each document that stand in a benchmark passage.

    Reads ``doc_id, text`` and ``item_id, text``; a document's other columns are
    kept, unless named like a result. Adds ``n_words, n_hit``, the sorted
    ``items`` found, and ``contaminated``: at least one word in 20 is hit. Null
    and empty texts have no words, and such items match nothing; rows of one
    ``item_id`` count as one item. Item hashes are broadcast only up to
    ``broadcast_rows``.
    """
    item = F.xxhash64("item_id", "text").alias("item")
    hashed = benchmark.select(item, "item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    items = hashed.select("item", F.struct(F.col("item_id").cast("string").alias("item_id"), size.alias("size"), grams(F.col("words"), size).alias("windows")).alias("passage")).dropDuplicates(["item"])
    prints = hashed.select("item", F.explode(F.when(F.size("words") >= WINDOW, kept_hashes(F.col("words"))).otherwise(F.array(F.xxhash64("words")))).alias("print")).distinct()
    # At most twelve lengths below a whole window; mostly there are none.
    short = [r[0] for r in hashed.select(F.size("words").alias("n")).where(f"n < {WINDOW}").distinct().collect()]
    if prints.count() <= broadcast_rows:
        prints = F.broadcast(prints)
    # With the id in the key, the copies of one text spread over many tasks.
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("text_key")

    def all_prints(words: Column) -> Column:
        return F.array_distinct(F.concat(kept_hashes(words), *[grams(words, n) for n in short])) if short else kept_hashes(words)

    matches = docs.select(key, F.explode(bound(word_hashes(F.col("text")), all_prints)).alias("print")).join(prints, "print").select("text_key", "item").distinct()
    passages = matches.join(items, "item").groupBy("text_key").agg(F.collect_list("passage").alias("passages"))

    def places(words: Column, passage: Column) -> Column:
        found = F.transform(grams(words, passage["size"]), lambda h, i: F.when(F.array_contains(passage["windows"], h), i))
        return F.flatten(F.transform(F.filter(found, lambda i: i.isNotNull()), lambda i: F.sequence(i, i + passage["size"] - 1)))

    def judge(words: Column) -> Column:
        hits = F.transform(F.col("passages"), lambda p: F.struct(p["item_id"].alias("item_id"), places(words, p).alias("places")))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.filter(hits, lambda h: F.size(h["places"]) > 0).alias("hits"))

    own = [F.col(c) for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    judged = docs.select(*own, key).join(passages, "text_key", "left").select(*own, bound(word_hashes(F.col("text")), judge).alias("judged"))
    hits = F.coalesce("judged.hits", F.array().cast("array<struct<item_id:string,places:array<int>>>"))
    counted = judged.select(
        *own,
        F.col("judged.n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["places"])))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["item_id"]))).alias("items"),
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words shared with benchmark items, and a digest of those items."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not contaminated, with their own columns, whatever their names.

    Null and empty texts stay; repeated rows are judged alike.
    """
    aside = set_aside(docs).withColumn("doc_id", F.col("document.doc_id"))
    found = find_contamination(aside, read_table(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*own_columns(docs))
