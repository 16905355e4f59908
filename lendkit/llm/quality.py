"""Text quality from a sparse ensemble of rules over simple text statistics.

Shallow trees are grown on labelled texts. Every path from a tree's root to one
of its nodes is a rule: a conjunction of thresholds such as "over a tenth of
the words in capitals and few full stops". A lasso logistic regression weighs
the rules and drops most of them. What is left is compiled into a Spark column
expression, so scoring runs in the JVM, and a model can be read or edited as a
list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.columns import bound
from lendkit.llm.graphs import stored
from lendkit.llm.toxicity import held_out
from lendkit.sources.tables import read_table

#: What is counted in a text, as patterns.
COUNTED = {
    "word": r"\S+",
    "line": r"\n",
    "shout": r"[A-ZÀ-Þ]{2,}",
    "digit": r"[0-9]",
    "stop": r"[.,;:]",
    "cry": r"[!?]",
    "sign": r"[#$%&*|<>{}=~^_\\/+@\[\]]",
    "pair": r"([#-&*!?|=~.,-])\1",
    "again": r"(?<!\S)(\S++) \1(?!\S)",
}

#: Statistics of a text: counts per word, and characters and line breaks per word.
STATISTICS = ["length", *[c for c in COUNTED if c != "word"]]

SPLIT = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

#: Statistic number, whether it lies above the threshold (else at or below), threshold.
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules and the intercept of their logistic sum."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()
    intercept: float = 0.0


def text_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a whole text as an array; null and empty texts have zeros."""
    counts = F.struct(F.length(text).alias("length"), *[F.regexp_count(text, F.lit(p)).alias(c) for c, p in COUNTED.items()])
    return bound(counts, lambda n: F.array(*[F.coalesce(n[c] / F.greatest(n["word"], F.lit(1)), F.lit(0.0)) for c in STATISTICS]))


def _holds(statistics: Column, rule: tuple[Condition, ...]) -> Column:
    """Whether every condition of a rule is met."""
    met = F.lit(True)
    for statistic, above, threshold in rule:
        value = statistics[statistic]
        met = met & (value > threshold if above else value <= threshold)
    return met


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """The path to every node below the root, from the text in which Spark describes a tree."""
    path: list[Condition] = []
    rules = []
    for indent, statistic, sign, threshold in SPLIT.findall(description):
        path[len(indent) - 2 :] = [(int(statistic), sign == ">", float(threshold))]
        rules.append(tuple(path))
    return rules


def learn(docs: DataFrame, labels: DataFrame, texts: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> QualityModel:
    """Fit on at most ``texts`` labelled texts, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id, quality``; rows with nulls are skipped. Without
    texts of both kinds every text gets the same score: the share of good ones,
    or one half.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").distinct()
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(texts)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = stored(spark, found.select(F.col("quality").cast("double").alias("label"), text_statistics(F.col("text")).alias("statistics")), "quality_sample")
    kinds = {r.label for r in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        return QualityModel(intercept={0.0: -30.0, 1.0: 30.0}.get(next(iter(kinds), None), 0.0))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", maxBins=128, seed=1)
    grown = forest.fit(sample.select("label", array_to_vector("statistics").alias("features")))
    rules = sorted({rule for tree in grown.trees for rule in tree_rules(tree.toDebugString)})
    held = F.array(*[_holds(F.col("statistics"), rule).cast("double") for rule in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=100)
    fitted = lasso.fit(sample.select("label", array_to_vector(held).alias("features")))
    weighted = zip(rules, fitted.coefficients.toArray().tolist())
    return QualityModel(tuple((rule, weight) for rule, weight in weighted if weight), fitted.intercept)


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column, higher for better texts; null counts as empty text."""

    def score(statistics: Column) -> Column:
        total = F.lit(model.intercept)
        for rule, weight in model.rules:
            total = total + F.when(_holds(statistics, rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return bound(text_statistics(text), score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learned = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), learn(docs, learned)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
