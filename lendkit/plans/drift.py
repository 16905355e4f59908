"""How far the loans that arrive have moved away from the book that the default model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.functions.columns import edges_below, month_index, tenure_years
from lendkit.operators.dedup import unique_loans
from lendkit.operators.features import FEATURE_SOURCE_COLUMNS
from lendkit.operators.quantiles import exact_quantiles, long_values
from lendkit.schema import CATEGORICAL_COLUMNS
from lendkit.session import new_output_dir
from lendkit.sources.feed import current_feed_loans
from lendkit.sources.sinks import sink_table
from lendkit.sources.tables import read_loan_lines, read_loans

#: Stands for a share of nothing, whose logarithm does not exist.
LEAST_SHARE = 0.0001

BINS = 10


def stability_index(inputs: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """``column_name, psi``: the population stability index of each column between two groups of rows.

    ``inputs`` has a boolean column ``new``; rows without it are the base.
    Text columns have a bin per value, numeric ones ten bins with as many base
    rows each (fewer where many rows share a value), and missing values are a
    bin of their own.  ``psi`` is null when either group is empty.
    """
    spark = inputs.sparkSession
    values = long_values(inputs, numbers, ["new"])
    edges = exact_quantiles(values.where(~F.col("new")), BINS)
    number_bin = F.when(F.col("value").isNotNull() & ~F.isnan("value"), edges_below("edges", "value", BINS - 1).cast("string"))
    # One row of edges per column.
    binned = values.join(F.broadcast(edges), "column_name", "left").select("new", "column_name", number_bin.alias("bin"))
    kinds = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bin")) for c in texts])
    counts = (
        binned.unionByName(inputs.select("new", F.inline(kinds)))
        .groupBy("column_name", "bin")
        .agg(F.count_if(~F.col("new")).alias("base"), F.count_if("new").alias("fresh"))
    )
    sizes = {r["new"]: r["count"] for r in inputs.groupBy("new").count().collect()}
    names = spark.createDataFrame([(c,) for c in [*texts, *numbers]], "column_name string")
    if len(sizes) < 2:
        return names.withColumn("psi", F.lit(None).cast("double"))
    p, q = (F.when(F.col(c) == 0, LEAST_SHARE).otherwise(F.col(c) / F.lit(sizes[new])) for c, new in (("base", False), ("fresh", True)))
    return names.join(counts.groupBy("column_name").agg(F.sum((q - p) * F.ln(q / p)).alias("psi")), "column_name")


def feature_drift_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Population stability index of every model input between the loan book and the current feed loans.

    ``work_year`` and ``issue_date`` are compared as years of employment and
    issue month, as the model sees them.
    """
    path = f"{output_dir or new_output_dir(spark, 'feature_drift_report')}/inputs"
    book = unique_loans(read_loans(spark, data_dir), FEATURE_SOURCE_COLUMNS).withColumn("new", F.lit(False))
    feed = current_feed_loans(read_loan_lines(spark, data_dir), FEATURE_SOURCE_COLUMNS).withColumn("new", F.lit(True))
    derived = {"work_year": tenure_years("work_year"), "issue_date": month_index("issue_date")}
    sink_table(book.unionByName(feed.select(book.columns)).drop("loan_id").withColumns(derived), path)
    numbers = [c for c in FEATURE_SOURCE_COLUMNS if c not in CATEGORICAL_COLUMNS]
    return stability_index(spark.read.parquet(path), CATEGORICAL_COLUMNS, numbers)
