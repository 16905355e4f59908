"""Pockets of risk: combinations of loan and borrower attributes that default unusually often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.functions.columns import fold_case
from lendkit.operators.dedup import unique_loans
from lendkit.session import new_output_dir
from lendkit.sources.sinks import sink_table
from lendkit.sources.tables import read_loans

ATTRIBUTES = [
    "year_of_loan", "class", "work_type", "employer_type", "industry", "work_year", "house_exist",
    "house_loan_status", "censor_status", "marriage", "offsprings", "use", "region", "initial_list_status",
]


def _times(*factors) -> Column:
    """Exact product of whole numbers too large for 64 bits."""
    first, *rest = [(F.lit(x) if isinstance(x, int) else F.col(x)).cast("decimal(19,0)") for x in factors]
    for factor in rest:
        first = (first * factor).cast("decimal(38,0)")
    return first


def frequent_values(loans: DataFrame, attributes: list[str], min_percent: int) -> list[tuple[str, str | None]]:
    """Each attribute's values, as text, that at least ``min_percent`` of the loans share.

    There are at most ``100 / min_percent`` per attribute, so they fit anywhere.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in attributes])
    counts = loans.select(F.inline(values)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(_times("n", 100) >= F.lit(min_percent * loans.count())).collect()
    return sorted(((r["name"], r["value"]) for r in common), key=lambda v: (attributes.index(v[0]), v[1] is not None, v[1] or ""))


def segment_counts(loans: DataFrame, attributes: list[str], values: list[tuple[str, str | None]]) -> DataFrame:
    """``segment, loans, defaults`` for every combination of up to three of the ``values`` that occurs.

    Values are numbered from 1.  A segment is one long: the numbers of its
    values as digits of base ``len(values) + 1``, in attribute order.  Each loan
    is counted into its segments within its task, so the shuffle moves a row
    per task and segment, not per loan.
    """
    base = len(values) + 1
    number = {}
    for name in attributes:
        found = F.when(F.lit(False), F.lit(0).cast("bigint"))
        for i, (other, value) in enumerate(values, 1):
            if other == name:
                found = found.when(F.col(name).cast("string").eqNullSafe(F.lit(value)), F.lit(i).cast("bigint"))
        number[name] = found
    codes = loans.select("is_default", F.array_compact(F.array(*[number[name] for name in attributes])).alias("rest"), F.lit(0).cast("bigint").alias("segment"))
    # Each step adds a later value to the segment, or, from the second on, none (0).
    for step in range(3):
        choices = F.col("rest") if step == 0 else F.concat(F.array(F.lit(0).cast("bigint")), F.col("rest"))
        skipped = 1 if step == 0 else 0
        picked = codes.select("is_default", "rest", "segment", F.posexplode(choices).alias("place", "value"))
        codes = picked.select(
            "is_default",
            F.when(F.col("value") > 0, F.slice("rest", F.col("place") + 1 + skipped, len(attributes))).otherwise(F.array().cast("array<bigint>")).alias("rest"),
            F.when(F.col("value") > 0, F.col("segment") * base + F.col("value")).otherwise(F.col("segment")).alias("segment"),
        )
    return codes.groupBy("segment").agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_default") == 1).alias("defaults"))


def risky_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_percent: int = 1, lift_percent: int = 150, gain_percent: int = 110
) -> DataFrame:
    """Segments of the loan book whose loans default unusually often.

    A segment is all loans that share the values of one to three attributes; a
    missing value is a value like any other.  It is reported if it has a
    default, holds ``min_percent`` of all loans, and defaults at
    ``lift_percent`` of the overall rate and at ``gain_percent`` of the rate of
    every segment that drops one of its attributes.  Rates are compared as
    products of whole numbers, so equality counts.
    """
    path = output_dir or new_output_dir(spark, "risky_segments")
    book = unique_loans(read_loans(spark, data_dir), [*ATTRIBUTES, "is_default"])
    sink_table(book.withColumn("industry", fold_case("industry")), f"{path}/loans")
    loans = spark.read.parquet(f"{path}/loans")
    total, defaulted = loans.agg(F.count(F.lit(1)), F.count_if(F.col("is_default") == 1)).first()
    values = frequent_values(loans, ATTRIBUTES, min_percent)
    sink_table(segment_counts(loans, ATTRIBUTES, values), f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    base = len(values) + 1
    risky = counts.where(
        (F.col("defaults") > 0)
        & (_times("loans", 100) >= F.lit(min_percent * total))
        & (_times("defaults", total, 100) >= _times("loans", defaulted, lift_percent))
    )
    # Dropping the last, the middle and the first of three values; with fewer
    # values some of these give the segment itself, or none.
    wider = F.expr(
        f"filter(array(segment div {base}, segment div {base**2} * {base} + segment % {base}, segment % {base**2}), s -> s > 0 AND s != segment)"
    )
    parents = counts.select(F.col("segment").alias("parent"), F.col("loans").alias("parent_loans"), F.col("defaults").alias("parent_defaults"))
    gained = _times("defaults", "parent_loans", 100) >= _times("parent_defaults", "loans", gain_percent)
    chosen = (
        risky.select("*", F.explode_outer(wider).alias("parent"))
        .join(parents, "parent", "left")
        .groupBy("segment", "loans", "defaults")
        .agg(F.bool_and(F.coalesce(gained, F.lit(True))).alias("gained"))
        .where("gained")
    )
    items = F.expr(f"filter(array(segment div {base**2}, segment div {base} % {base}, segment % {base}), i -> i > 0)")
    names, texts = (F.array(*[F.lit(v[k]).cast("string") for v in values]) for k in (0, 1))
    rate = F.col("defaults") / F.col("loans")
    return chosen.withColumn("items", items).select(
        F.transform("items", lambda i: F.get(names, i.cast("int") - 1)).alias("attributes"),
        F.transform("items", lambda i: F.get(texts, i.cast("int") - 1)).alias("values"),
        "loans",
        "defaults",
        rate.alias("default_rate"),
        F.try_divide(rate, F.lit(defaulted / total if total else None).cast("double")).alias("lift"),
    )
