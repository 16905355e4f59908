"""Jobs judging external scorecards against observed defaults.

Each stored score row counts once (rows sharing a ``score_id`` are
copies).  Decisions are judged where both the decision and the outcome are
known; scores are judged where the score is a number and the outcome is
known.  A ``defaulted`` of 1 is a default; any other value is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.operators.dedup import unique_loans
from lendkit.operators.evaluation import (
    binned_auc,
    calibration_table,
    confusion_counts,
    exact_auc,
    threshold_curve,
    with_ratios,
)
from lendkit.sources.tables import read_loans, read_scorecards


def unique_scores(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per score_id, narrowed to ``columns``."""
    cols = ["score_id"] + [c for c in columns if c != "score_id"]
    return read_scorecards(spark, data_dir).select(*cols).distinct()


def _eligible():
    return F.col("decision").isNotNull() & F.col("defaulted").isNotNull()


def scorecard_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each scorecard's decisions against observed defaults."""
    scores = unique_scores(spark, data_dir, ["scorecard", "decision", "defaulted"])
    return confusion_counts(scores, ["scorecard"], "defaulted", "decision", _eligible())


def scorecard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 score and accuracy of each scorecard's decisions."""
    cm = with_ratios(scorecard_confusion(spark, data_dir))
    return cm.select(
        "scorecard",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        "precision",
        "recall",
        "f1",
        "accuracy",
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_scores(spark, data_dir, ["scorecard", "score", "defaulted"])


def scorecard_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each scorecard's score."""
    return exact_auc(_scored(spark, data_dir), ["scorecard"], "defaulted", "score")


def scorecard_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each scorecard from a curve of at most 1,000 thresholds."""
    return binned_auc(_scored(spark, data_dir), ["scorecard"], "defaulted", "score", bins=1000)


def scorecard_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorecard's ROC points, one per distinct score used as the threshold."""
    return threshold_curve(_scored(spark, data_dir), ["scorecard"], "defaulted", "score")


def scorecard_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed default rate in ten score bins, per scorecard."""
    return calibration_table(_scored(spark, data_dir), ["scorecard"], "defaulted", "score", bins=10)


def scorecard_metrics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each scorecard within each loan grade.

    Eligible scores are first reduced to per-(scorecard, loan) counts, so
    the join with the loan book carries one small row per scored loan.
    """
    scores = unique_scores(spark, data_dir, ["loan_id", "scorecard", "decision", "defaulted"]).where(_eligible())
    per_loan = confusion_counts(scores, ["scorecard", "loan_id"], "defaulted", "decision")
    grades = unique_loans(read_loans(spark, data_dir), ["class"])
    joined = per_loan.join(grades, "loan_id", "inner")
    cm = joined.groupBy("scorecard", "class").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])
    return with_ratios(cm).select("scorecard", "class", "tp", "fp", "fn", "tn", "precision", "recall")


def latest_score_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent score of each loan from each scorecard (ties: larger score_id)."""
    scores = read_scorecards(spark, data_dir).select(
        "loan_id", "scorecard", "score_id", "score", "decision", "scored_at"
    )
    w = Window.partitionBy("loan_id", "scorecard").orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    return scores.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def scorecard_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of scorecards agrees on the same loan, and how their scores correlate.

    Uses each loan's latest score from each scorecard.  The scorecards are
    pivoted into columns (one per scorecard, a short list), so every pair
    is compared inside one aggregation over loans; no pairs of rows are
    formed.  Per pair ``scorecard_a < scorecard_b``: ``loans`` scored with a
    decision by both, ``agree`` (same decision), ``agreement`` (their
    ratio) and ``score_corr`` (Pearson correlation of the two scores over
    loans both scored).
    """
    latest = latest_score_per_loan(spark, data_dir).select("loan_id", "scorecard", "decision", "score")
    cards = sorted(r["scorecard"] for r in latest.select("scorecard").distinct().collect())
    if len(cards) < 2:
        return spark.createDataFrame(
            [], "scorecard_a string, scorecard_b string, loans bigint, agree bigint, agreement double, score_corr double"
        )
    wide = latest.groupBy("loan_id").pivot("scorecard", cards).agg(
        F.first("decision").alias("d"), F.first("score").alias("s")
    )
    pairs = [(a, b) for i, a in enumerate(cards) for b in cards[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        da, db, sa, sb = (F.col(f"`{card.replace('`', '``')}_{value}`") for value in "ds" for card in (a, b))
        both = da.isNotNull() & db.isNotNull()
        clean = sa.isNotNull() & sb.isNotNull() & ~F.isnan(sa) & ~F.isnan(sb)
        aggs += [
            F.count_if(both).alias(f"_n{i}"),
            F.count_if(both & (da == db)).alias(f"_a{i}"),
            F.corr(F.when(clean, sa), F.when(clean, sb)).alias(f"_c{i}"),
        ]
    totals = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("scorecard_a"),
                F.lit(b).alias("scorecard_b"),
                F.col(f"_n{i}").alias("loans"),
                F.col(f"_a{i}").alias("agree"),
                F.col(f"_c{i}").alias("score_corr"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    out = totals.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        "scorecard_a", "scorecard_b", "loans", "agree",
        F.try_divide(F.col("agree").cast("double"), F.col("loans").cast("double")).alias("agreement"),
        "score_corr",
    )
