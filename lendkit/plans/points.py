"""A points table that loan officers can add up by hand to judge an applicant."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.functions.columns import edges_below, month_index, tenure_years
from lendkit.operators.dedup import unique_loans
from lendkit.operators.features import FEATURE_SOURCE_COLUMNS, split_assignment
from lendkit.operators.quantiles import exact_quantiles, long_values
from lendkit.schema import CATEGORICAL_COLUMNS
from lendkit.session import new_output_dir
from lendkit.sources.sinks import sink_table
from lendkit.sources.tables import read_loans

NUMBERS = [c for c in FEATURE_SOURCE_COLUMNS if c not in CATEGORICAL_COLUMNS]

#: So many points more halve the odds of default.
POINTS_TO_HALVE = 20

#: Training loans at the average default rate that each bin is given on top of its own.
PRIOR_LOANS = 20


def binned_loans(loans: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """The loans with each number replaced by its bin: how many of its column's edges are smaller.  Null and NaN have none."""
    bins = {}
    for c in NUMBERS:
        below = edges_below(F.array(*[F.lit(e) for e in edges[c]]), F.col(c).cast("double"), len(edges[c])) if edges.get(c) else F.lit(0)
        bins[c] = F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), below).cast("int")
    return loans.withColumns(bins)


def bin_counts(binned: DataFrame) -> DataFrame:
    """``column_name, value, bin, loans, defaults`` and how many of both are ``trained`` and ``trained_defaults``."""
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(None).cast("int").alias("bin")) for c in CATEGORICAL_COLUMNS]
    numbers = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), F.col(c).alias("bin")) for c in NUMBERS]
    default, trained = F.col("is_default") == 1, F.col("split") == "train"
    return (
        binned.select("is_default", "split", F.inline(F.array(*texts, *numbers)))
        .groupBy("column_name", "value", "bin")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(default).alias("defaults"),
            F.count_if(trained).alias("trained"),
            F.count_if(trained & default).alias("trained_defaults"),
        )
    )


def points_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 10) -> DataFrame:
    """Points per bin of every model input; a loan's total over its bins tells its risk, more being safer.

    Text columns have a bin per value, numbers up to ten of similar size, and
    missing values one of their own.  A bin's evidence is its log-odds of
    default against those of all loans.  A logistic regression weighs the
    columns' evidence, so that columns which say the same do not count twice.
    Only training loans set points; bins without any have 0.

    Returns ``column_name, value`` (text columns), ``bin`` and ``up_to`` (numbers: the
    bin's upper edge, null for the last), ``loans, defaults, points``.
    """
    run_dir = output_dir or new_output_dir(spark, "points_scorecard")
    derived = {"work_year": tenure_years("work_year"), "issue_date": month_index("issue_date"), "split": split_assignment()}
    book = unique_loans(read_loans(spark, data_dir), [*FEATURE_SOURCE_COLUMNS, "is_default"]).withColumns(derived)
    sink_table(book, f"{run_dir}/inputs")
    inputs = spark.read.parquet(f"{run_dir}/inputs")
    # At most parts - 1 edges for each of the 33 number columns.
    edges = {r["column_name"]: r["edges"] for r in exact_quantiles(long_values(inputs, NUMBERS), parts).collect()}
    sink_table(binned_loans(inputs, edges), f"{run_dir}/binned")
    binned = spark.read.parquet(f"{run_dir}/binned")

    trained, defaults = binned.where("split = 'train'").agg(F.count(F.lit(1)), F.count_if(F.col("is_default") == 1)).first()
    learnable = 0 < defaults < trained
    rate = defaults / trained if learnable else 0.5
    bad = F.col("trained_defaults") + PRIOR_LOANS * rate
    good = F.col("trained") - F.col("trained_defaults") + PRIOR_LOANS * (1 - rate)
    sink_table(bin_counts(binned).withColumn("evidence", F.ln(bad / good) - math.log(rate / (1 - rate))), f"{run_dir}/bins")
    bins = spark.read.parquet(f"{run_dir}/bins")

    weights = dict.fromkeys(FEATURE_SOURCE_COLUMNS, 0.0)
    if learnable:
        # Evidence of the numbers' bins, at most parts + 1 for each column.
        of_bins: dict[str, dict[int | None, float]] = {c: {} for c in NUMBERS}
        for r in bins.where(F.col("column_name").isin(NUMBERS)).select("column_name", "bin", "evidence").collect():
            of_bins[r["column_name"]][r["bin"]] = r["evidence"]
        evidence = []
        for c, found in of_bins.items():
            in_order = F.array(*[F.lit(found.get(i, 0.0)) for i in range(parts)])
            evidence.append(F.coalesce(F.get(in_order, F.col(c)), F.lit(found.get(None, 0.0))).alias(f"{c}_evidence"))
        train = binned.where("split = 'train'").select("is_default", *CATEGORICAL_COLUMNS, *evidence)
        for c in CATEGORICAL_COLUMNS:
            own = bins.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("evidence").alias(f"{c}_evidence"))
            train = train.join(own, F.col(c).eqNullSafe(F.col("_value"))).drop("_value")
        vectors = VectorAssembler(inputCols=[f"{c}_evidence" for c in FEATURE_SOURCE_COLUMNS], outputCol="evidence").transform(train)
        fitted = LogisticRegression(featuresCol="evidence", labelCol="is_default").fit(vectors.select("evidence", "is_default"))
        weights = dict(zip(FEATURE_SOURCE_COLUMNS, (float(w) for w in fitted.coefficients)))

    columns = spark.createDataFrame([(c, weights[c], edges.get(c)) for c in FEATURE_SOURCE_COLUMNS], "column_name string, weight double, edges array<double>")
    points = -F.col("weight") * F.col("evidence") * F.lit(POINTS_TO_HALVE / math.log(2))
    return bins.join(columns, "column_name").select(
        "column_name", "value", "bin", F.get("edges", F.col("bin")).alias("up_to"), "loans", "defaults", F.round(points).cast("int").alias("points")
    )
