"""Reports over the loan book.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.  All of them start from :func:`unique_loans` narrowed to the
columns they need, so one shuffle removes stored copies of a loan and only
those columns travel; the aggregations that follow are partial-then-final
hash aggregates whose width is the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import (
    amount_band,
    amount_bucket,
    bucket_label,
    class_weight,
    fold_case,
    interest_payable,
    is_positive,
    issue_year,
    month_index,
    parse_issue_date,
    tenure_years,
)
from lendkit.operators.aggregates import (
    add_share,
    amount_bands,
    approx_quantiles,
    band_frame,
    count_by_key,
    default_rates,
    filter_counts,
    non_null_profile,
    rank_by_count,
)
from lendkit.operators.dedup import duplicate_loan_ids, unique_loans
from lendkit.operators.cleaning import fill_missing
from lendkit.schema import CATEGORICAL_COLUMNS, GRADES, LOAN_COLUMN_NAMES
from lendkit.sources.tables import read_grade_scale, read_loans
from lendkit.sources.sinks import sink_table
from lendkit.session import new_output_dir


def _sum_amount(c: str = "total_loan"):
    """Sum of the non-null, non-NaN amounts; 0 when there are none."""
    clean = F.when(~F.isnan(F.col(c)), F.col(c))
    return F.coalesce(F.sum(clean), F.lit(0.0))


def industry_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries ranked by loan count, with each one's share of all loans.

    The industry key is lower-cased (not trimmed), so letter case never
    splits an industry; a null industry is a key of its own.
    """
    loans = unique_loans(read_loans(spark, data_dir), ["industry"])
    counts = count_by_key(loans, fold_case("industry"), "industry", "count")
    ranked = rank_by_count(add_share(counts), "industry")
    return ranked.select("rank", "industry", "count", "share")


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per grade (exact text, null its own group)."""
    loans = unique_loans(read_loans(spark, data_dir), ["class", "is_default"])
    return default_rates(loans, ["class"]).select("class", "loans", "defaults", "default_rate")


def default_rate_by_sub_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of each of the grade scale's sub-grades, empty ones included."""
    loans = unique_loans(read_loans(spark, data_dir), ["sub_class", "is_default"])
    rates = default_rates(loans.where(F.col("sub_class").isNotNull()), ["sub_class"])
    scale = read_grade_scale(spark, data_dir).select("sub_class", "class", "grade_rank", "sub_rank")
    return scale.join(rates, "sub_class", "left").select(
        "sub_class",
        "class",
        "grade_rank",
        "sub_rank",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"),
        "default_rate",
    )


def default_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per lower-cased industry."""
    loans = unique_loans(read_loans(spark, data_dir), ["industry", "is_default"])
    return default_rates(loans, [fold_case("industry").alias("industry")]).select(
        "industry", "loans", "defaults", "default_rate"
    )


def default_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults, default rate and share of the book per region code (null its own group)."""
    loans = unique_loans(read_loans(spark, data_dir), ["region", "is_default"])
    rates = default_rates(loans, ["region"])
    return add_share(rates, "loans", "share").select("region", "loans", "defaults", "default_rate", "share")


def default_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per parsed years of employment."""
    loans = unique_loans(read_loans(spark, data_dir), ["work_year", "is_default"])
    return default_rates(loans, [tenure_years("work_year").alias("tenure")]).select(
        "tenure", "loans", "defaults", "default_rate"
    )


def default_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per 2,000-wide band below 40,000; all 20 bands."""
    loans = unique_loans(read_loans(spark, data_dir), ["total_loan", "is_default"])
    rates = default_rates(
        loans.select(amount_band("total_loan").alias("band"), "is_default").where(F.col("band").isNotNull()),
        ["band"],
    )
    return band_frame(spark).join(rates, "band", "left").select(
        "band",
        "label",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"),
        "default_rate",
    )


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by issue year and loan term."""
    loans = unique_loans(read_loans(spark, data_dir), ["issue_date", "year_of_loan", "is_default"])
    return default_rates(loans, [issue_year("issue_date").alias("issue_year"), "year_of_loan"]).select(
        "issue_year", "year_of_loan", "loans", "defaults", "default_rate"
    )


def issuance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans issued and principal lent per 30-day issue period since 2007-07-01."""
    loans = unique_loans(read_loans(spark, data_dir), ["issue_date", "total_loan"])
    return loans.groupBy(month_index("issue_date").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("loans"), _sum_amount().alias("principal")
    )


def amount_bands_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts for every grade A..G and 2,000-wide band below 40,000, zeros included."""
    loans = unique_loans(read_loans(spark, data_dir), ["class", "total_loan"]).where(F.col("class").isin(GRADES))
    counts = amount_bands(loans, by=["class"])
    cells = _grade_band_cells(spark)
    return cells.join(counts, ["class", "band"], "left").select(
        "class", "band", "label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _grade_band_cells(spark: SparkSession) -> DataFrame:
    """The 140 (grade, band) cells, built from the band list and a grade array."""
    grades = F.array(*[F.lit(g) for g in GRADES])
    return band_frame(spark).select(F.explode(grades).alias("class"), "band", "label")


def top_borrowers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` borrowers with the most loans, ties by smaller user_id.

    The per-borrower aggregate is partial-then-final, so the house account
    is collapsed map-side; the top ``n`` is taken per partition before a
    single small merge.
    """
    loans = unique_loans(read_loans(spark, data_dir), ["user_id", "total_loan", "is_default"])
    per_user = loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _sum_amount().alias("principal"),
        F.sum(is_positive("is_default")).cast("bigint").alias("defaults"),
    )
    top = per_user.orderBy(F.col("loans").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("loans").desc(), F.col("user_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "user_id", "loans", "principal", "defaults")


def employer_industry_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts for every (employer type, lower-cased industry) pair present."""
    loans = unique_loans(read_loans(spark, data_dir), ["employer_type", "industry"])
    return loans.groupBy("employer_type", fold_case("industry").alias("industry")).agg(
        F.count(F.lit(1)).alias("loans")
    )


def duplicate_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan numbers stored more than once, with how many copies."""
    return duplicate_loan_ids(read_loans(spark, data_dir).select("loan_id"))


def rate_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose interest rate lies outside their sub-grade's band (bounds inclusive)."""
    loans = unique_loans(read_loans(spark, data_dir), ["sub_class", "interest"]).where(
        F.col("interest").isNotNull() & ~F.isnan("interest")
    )
    scale = read_grade_scale(spark, data_dir).select("sub_class", "rate_low", "rate_high")
    joined = loans.join(scale, "sub_class", "inner")
    return joined.where((F.col("interest") < F.col("rate_low")) | (F.col("interest") > F.col("rate_high"))).select(
        "loan_id", "sub_class", "interest", "rate_low", "rate_high"
    )


def category_index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of every value of the five categorical columns."""
    from lendkit.operators.features import category_index_table

    loans = unique_loans(read_loans(spark, data_dir), CATEGORICAL_COLUMNS)
    return category_index_table(loans, CATEGORICAL_COLUMNS)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null values of each loan column, as stored (copies counted)."""
    return non_null_profile(read_loans(spark, data_dir), LOAN_COLUMN_NAMES)


def loan_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored rows with the smallest loan numbers, selected columns only."""
    cols = ["loan_id", "user_id", "total_loan", "class", "industry", "is_default"]
    return read_loans(spark, data_dir).select(*cols).orderBy("loan_id").limit(n)


def loan_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: amount bucket and label, tenure years and issue month index."""
    loans = unique_loans(read_loans(spark, data_dir), ["total_loan", "work_year", "issue_date"])
    lo = amount_bucket("total_loan")
    return loans.select(
        "loan_id",
        lo.alias("amount_lo"),
        bucket_label(lo, lo + F.lit(1000)).alias("amount_label"),
        tenure_years("work_year").alias("tenure"),
        month_index("issue_date").alias("issue_month"),
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book, one row per loan, with every null or NaN replaced by -1."""
    return fill_missing(unique_loans(read_loans(spark, data_dir)))


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the 0.7 / 0.3 training weight of a default against a non-default."""
    loans = unique_loans(read_loans(spark, data_dir), ["is_default"])
    return loans.select("loan_id", "is_default", class_weight("is_default").alias("weight"))


def loan_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard of loan counts under fixed conditions."""
    loans = unique_loans(
        read_loans(spark, data_dir), ["is_default", "year_of_loan", "total_loan", "work_year", "issue_date"]
    )
    return filter_counts(
        loans,
        {
            "loans": F.lit(True),
            "defaults": F.col("is_default") == 1,
            "five_year": F.col("year_of_loan") == 5,
            "over_limit": F.col("total_loan") >= 40000,
            "missing_work_year": F.col("work_year").isNull() | (F.col("work_year") == ""),
            "missing_issue_date": F.col("issue_date").isNull() | (F.col("issue_date") == ""),
        },
    )


def tenured_status_share(spark: SparkSession, data_dir: str, min_years: int = 5) -> DataFrame:
    """Distribution of censor_status among loans of borrowers with tenure above ``min_years``."""
    loans = unique_loans(read_loans(spark, data_dir), ["work_year", "censor_status"])
    tenured = loans.where(tenure_years("work_year") > min_years)
    counts = count_by_key(tenured, "censor_status", "censor_status", "count")
    return add_share(counts).select("censor_status", "count", "share")


def total_interest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: number of loans and total interest payable over them."""
    loans = unique_loans(read_loans(spark, data_dir), ["user_id", "year_of_loan", "monthly_payment", "total_loan"])
    return loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(interest_payable()).alias("total_money")
    )


def interest_payable_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade: loans, principal and total interest payable."""
    loans = unique_loans(read_loans(spark, data_dir), ["class", "year_of_loan", "monthly_payment", "total_loan"])
    return loans.groupBy("class").agg(
        F.count(F.lit(1)).alias("loans"),
        _sum_amount().alias("principal"),
        F.sum(interest_payable()).alias("total_money"),
    )


def instalment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments due per calendar month, their amount and the part that defaulted loans owe.

    A loan pays monthly over its whole term, first in the month after its
    issue.  Loans without a real issue date, a payment or a term of 1 to 50
    years are left out.  Loans are first summed per first month and term; only
    those sums, at most fifty a month, are spread over the months they cover.
    """
    loans = unique_loans(read_loans(spark, data_dir), ["issue_date", "year_of_loan", "monthly_payment", "is_default"])
    first = F.add_months(F.trunc(parse_issue_date("issue_date"), "month"), 1)
    owed = F.when(F.col("is_default") == 1, F.col("monthly_payment")).otherwise(0.0)
    starts = (
        loans.withColumn("first", first)
        .where(F.col("first").isNotNull() & F.col("year_of_loan").between(1, 50) & ~F.isnan("monthly_payment") & F.col("monthly_payment").isNotNull())
        .groupBy("first", "year_of_loan")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("monthly_payment").alias("amount"), F.sum(owed).alias("owed"))
    )
    months = F.explode(F.sequence(F.lit(0), F.col("year_of_loan") * 12 - 1)).alias("later")
    return (
        starts.select("first", "n", "amount", "owed", months)
        .groupBy(F.expr("add_months(first, later)").alias("due_month"))
        .agg(F.sum("n").alias("instalments"), F.sum("amount").alias("amount"), F.sum("owed").alias("defaulted_amount"))
    )


def _chart_layout(spark: SparkSession) -> DataFrame:
    """The 27 chart positions: grades A..G, then the twenty 2,000-wide amount bands."""
    rows = [("grade", i + 1, g, g) for i, g in enumerate(GRADES)]
    rows += [("amount", b, f"{2000 * (b - 1)}-{2000 * b}", str(b)) for b in range(1, 21)]
    return spark.createDataFrame(rows, "chart string, position int, label string, key string")


def loan_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two chart tables of the stored loan book as one frame (27 rows)."""
    return loan_profile(read_loans(spark, data_dir))


def loan_profile(loan_rows: DataFrame) -> DataFrame:
    """Loans per grade and per amount band, for any table of loan rows (copies allowed).

    One ``cube`` over the de-duplicated loans yields the per-grade totals
    and the per-band totals together (told apart by ``grouping_id``), so
    the loan book is scanned and shuffled once for both charts.
    """
    loans = unique_loans(loan_rows, ["class", "total_loan"])
    grade = F.when(F.col("class").isin(GRADES), F.col("class"))
    band = amount_band("total_loan")
    totals = loans.cube(grade.alias("grade"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")
    )
    # grouping_id 1: totals per grade (band rolled up); 2: per band.
    keyed = totals.where(F.col("gid").isin(1, 2)).select(
        F.when(F.col("gid") == 1, F.lit("grade")).otherwise(F.lit("amount")).alias("chart"),
        F.when(F.col("gid") == 1, F.col("grade")).otherwise(F.col("band").cast("string")).alias("key"),
        "count",
    )
    joined = _chart_layout(loan_rows.sparkSession).join(keyed, ["chart", "key"], "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    chart_total = F.sum(count).over(Window.partitionBy("chart"))
    pct = F.when(F.col("chart") == "grade", F.try_divide(count * F.lit(100.0), chart_total))
    return joined.select("chart", "position", "label", count.alias("count"), pct.cast("double").alias("pct"))


def loan_profile_charts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute both chart tables, store them as one table and return what was stored."""
    path = output_dir or new_output_dir(spark, "loan_profile_charts")
    sink_table(loan_profile_rows(spark, data_dir).coalesce(1), path)
    return spark.read.parquet(path)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate principal quantiles at 1, 5, 25, 50, 75, 95 and 99 percent."""
    loans = unique_loans(read_loans(spark, data_dir), ["total_loan"])
    return approx_quantiles(loans, "total_loan", [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]).withColumnRenamed(
        "total_loan", "amount"
    )


def approx_distinct_borrowers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct borrowers per lower-cased industry (HyperLogLog++, 1% error).

    Sketches merge map-side, so no exact distinct set is ever shuffled and
    repeated rows cannot change the estimate.
    """
    loans = read_loans(spark, data_dir).select("industry", "user_id")
    return loans.groupBy(fold_case("industry").alias("industry")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("borrowers")
    )
