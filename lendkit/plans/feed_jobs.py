"""Jobs over the raw origination feed.

The feed is read by field position (see :mod:`lendkit.sources.feed`).  The
*current* feed loans are, per ``loan_id``, the valid line received last
(ties to the larger ``line_id``): re-deliveries and corrections never give
a loan two rows.

The report jobs write their result where the caller says (or into a fresh
folder of the shared work folder), refuse to overwrite an existing folder,
and return a DataFrame that reads back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.columns import arrival_day, file_date, fold_case, interest_payable, tenure_years
from lendkit.operators.aggregates import add_share, amount_histogram, count_by_key, rank_by_count
from lendkit.schema import LOAN_COLUMN_NAMES, LOAN_LINES_SCHEMA
from lendkit.session import list_dir_names, new_output_dir, path_exists
from lendkit.sources.feed import current_feed_loans, drop_carriage_return, latest_per_loan, parse_lines, valid_loan_rows
from lendkit.sources.sinks import (
    read_csv_sink,
    read_histogram_text,
    read_ranked_text,
    sink_csv,
    sink_histogram_text,
    sink_ranked_text,
    sink_table,
)
from lendkit.sources.tables import read_loan_lines, read_loans


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or new_output_dir(spark, name)


def parse_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan rows, one per valid feed line, every delivery kept."""
    return valid_loan_rows(read_loan_lines(spark, data_dir))


def _numbered(spark: SparkSession, path: str, finished: bool = True) -> list[int]:
    """Numbers of the ``run=<n>`` folders in ``path``; a stopped write leaves no ``_SUCCESS`` marker."""
    names = [n for n in list_dir_names(spark, path) if n.startswith("run=")]
    return [int(n[4:]) for n in names if not finished or path_exists(spark, f"{path}/{n}/_SUCCESS")]


def ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line that :func:`ingest_loan_lines` has judged under this folder.

    Typed loan columns for valid lines; ``line`` and ``reason`` for the
    others, which are the quarantine (``where("not valid")``). ``run`` is
    the number of the call that took the line in.
    """
    parsed = parse_lines(spark.createDataFrame([], LOAN_LINES_SCHEMA))
    schema = T.StructType([*parsed.schema.fields, T.StructField("delivery", T.LongType()), T.StructField("run", T.IntegerType())])
    runs = _numbered(spark, f"{output_dir}/lines")
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output_dir}/lines").where(F.col("run").isin(runs))


def ingest_loan_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the feed into a typed, de-duplicated loan table and a quarantine.

    Each call takes in the lines that no earlier call with the same output
    folder has stored: they are parsed once and written to ``lines``, split
    into valid and quarantined ones (see :func:`ingested_lines`). The loan
    table, one row per current feed loan with the kept line's ``line_id``
    and ``received_at``, is then the last finished one brought up to date
    with the valid lines stored since. A call that stops part-way leaves
    folders without a marker, which later calls pass over, so every line
    ends up in exactly one of the two tables whenever it arrived.
    """
    out = _out(spark, output_dir, "ingest_loan_lines")
    run = 1 + max(_numbered(spark, f"{out}/lines", False) + _numbered(spark, f"{out}/loans", False), default=0)
    lines = read_loan_lines(spark, data_dir).withColumn("delivery", F.xxhash64("file_name", "received_at", "line"))
    if _numbered(spark, f"{out}/lines"):
        seen = ingested_lines(spark, out).select(F.col("line_id").alias("_id"), F.col("delivery").alias("_delivery"))
        lines = lines.join(seen, F.col("line_id").eqNullSafe(F.col("_id")) & (F.col("delivery") == F.col("_delivery")), "left_anti")
    parsed = parse_lines(lines).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    parsed.write.partitionBy("valid").parquet(f"{out}/lines/run={run}")

    kept = [*LOAN_COLUMN_NAMES, "line_id", "received_at"]
    before = max(_numbered(spark, f"{out}/loans"), default=0)
    rows = ingested_lines(spark, out).where(F.col("valid") & (F.col("run") > before)).select(*kept)
    if before:
        rows = rows.unionByName(spark.read.parquet(f"{out}/loans/run={before}"))
    latest_per_loan(rows).select(*kept).write.parquet(f"{out}/loans/run={run}")
    return spark.read.parquet(f"{out}/loans/run={run}")


def merged_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan book with current feed loans applied: feed rows replace book rows by loan_id.

    Book rows and every valid feed delivery are ranked per ``loan_id`` in a
    single shuffle: feed rows first (latest delivery first), then the book
    copy.  That one window removes book copies, older deliveries and
    replaced book rows together.
    """
    feed = valid_loan_rows(read_loan_lines(spark, data_dir)).select(
        *LOAN_COLUMN_NAMES, F.lit(0).alias("_prio"), "received_at", "line_id"
    )
    book = read_loans(spark, data_dir).select(
        *LOAN_COLUMN_NAMES,
        F.lit(1).alias("_prio"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    w = Window.partitionBy("loan_id").orderBy(
        F.col("_prio").asc(), F.col("received_at").desc_nulls_last(), F.col("line_id").desc_nulls_last()
    )
    ranked = feed.unionByName(book).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return ranked.select(
        *LOAN_COLUMN_NAMES, F.when(F.col("_prio") == 0, F.lit("feed")).otherwise(F.lit("book")).alias("source")
    )


def upsert_loan_book(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge current feed loans into the loan book and store the result in one write.

    The merged table is published by a single job commit, so readers see
    either the old book or the whole merged book, never a mix.
    """
    out = _out(spark, output_dir, "upsert_loan_book")
    sink_table(merged_loan_book(spark, data_dir), out)
    return spark.read.parquet(out)


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """``loan_id, column_name`` for every book loan field the current feed changes.

    Null equals null, NaN equals NaN, text compares exactly and numbers by value.
    Stored copies of a loan name the same fields, so the copies are removed
    from that short list and the wide book is shuffled once.
    """
    book = read_loans(spark, data_dir)
    feed = current_feed_loans(read_loan_lines(spark, data_dir)).select(*LOAN_COLUMN_NAMES)
    others = [c for c in LOAN_COLUMN_NAMES if c != "loan_id"]
    b = book.select("loan_id", *[F.col(c).alias(f"b_{c}") for c in others])
    f = feed.select("loan_id", *[F.col(c).alias(f"f_{c}") for c in others])
    joined = b.join(f, "loan_id", "inner")
    changed = F.array(
        *[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in others]
    )
    return joined.select("loan_id", F.explode(F.array_compact(changed)).alias("column_name")).distinct()


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, valid, invalid and re-delivered lines, first and last arrival.

    A valid line is a re-delivery when the same text (less one trailing
    carriage return) arrived earlier as a valid line.  Lines are first summed
    up per text and file, so a much-repeated line is collapsed map-side and a
    text has one row per file when its first delivery is looked up.  Texts
    travel as 128-bit digests.
    """
    parsed = parse_lines(read_loan_lines(spark, data_dir).select("line_id", "file_name", "received_at", "line"))
    per_text = parsed.groupBy(F.unhex(F.md5(drop_carriage_return(F.col("line")))).alias("text"), "valid", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("received_at", "line_id")).alias("first"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    first_file = F.row_number().over(Window.partitionBy("text", "valid").orderBy("first", "file_name")) == 1
    return (
        per_text.withColumn("first_file", first_file)
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(F.col("valid"), F.col("lines")).otherwise(0)).alias("valid"),
            F.sum(F.when(F.col("valid"), 0).otherwise(F.col("lines"))).alias("invalid"),
            F.sum(F.when(F.col("valid"), F.col("lines") - F.col("first_file").cast("int")).otherwise(0)).alias("redelivered"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def industry_ranking_rows(lines: DataFrame) -> DataFrame:
    """``industry, count`` of current feed loans per lower-cased industry."""
    feed = current_feed_loans(lines, ["industry"])
    return count_by_key(feed, fold_case("industry"), "industry", "count")


def industry_ranking_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank industries of current feed loans and write ``industry<TAB>count`` lines in rank order.

    Returns ``rank, industry, count`` read back from the written text.
    """
    out = _out(spark, output_dir, "industry_ranking_report")
    counts = industry_ranking_rows(read_loan_lines(spark, data_dir))
    sink_ranked_text(counts, out, "industry", "count", [F.col("count").desc(), F.col("industry").asc_nulls_last()])
    back = read_ranked_text(spark, out, "industry", "count")
    return rank_by_count(back, "industry").select("rank", "industry", "count")


def amount_histogram_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Histogram of current feed loan amounts, written as ``((lo,hi),count)`` lines."""
    out = _out(spark, output_dir, "amount_histogram_report")
    feed = current_feed_loans(read_loan_lines(spark, data_dir), ["total_loan"])
    sink_histogram_text(amount_histogram(feed), out)
    return read_histogram_text(spark, out)


def employer_share_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of current feed loans per employer type, written as a headerless CSV folder."""
    out = _out(spark, output_dir, "employer_share_report")
    feed = current_feed_loans(read_loan_lines(spark, data_dir), ["employer_type"])
    shares = add_share(count_by_key(feed, "employer_type", "employer_type", "_n"), "_n").select("employer_type", "share")
    sink_csv(shares, out)
    return read_csv_sink(spark, out, T.StructType([T.StructField("employer_type", T.StringType()), T.StructField("share", T.DoubleType())]))


def interest_payable_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Interest payable of every current feed loan with its borrower, as a headerless CSV folder."""
    out = _out(spark, output_dir, "interest_payable_report")
    feed = current_feed_loans(read_loan_lines(spark, data_dir), ["user_id", "year_of_loan", "monthly_payment", "total_loan"])
    sink_csv(feed.select("user_id", interest_payable().alias("total_money")), out)
    return read_csv_sink(spark, out, T.StructType([T.StructField("user_id", T.LongType()), T.StructField("total_money", T.DoubleType())]))


def tenured_borrowers_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, min_years: int = 5) -> DataFrame:
    """Current feed loans of borrowers with tenure above ``min_years``, as a headerless CSV folder."""
    out = _out(spark, output_dir, "tenured_borrowers_report")
    feed = current_feed_loans(read_loan_lines(spark, data_dir), ["user_id", "censor_status", "work_year"])
    rows = feed.select("user_id", "censor_status", tenure_years("work_year").alias("work_year")).where(
        F.col("work_year") > min_years
    )
    sink_csv(rows, out)
    schema = T.StructType(
        [T.StructField("user_id", T.LongType()), T.StructField("censor_status", T.IntegerType()), T.StructField("work_year", T.IntegerType())]
    )
    return read_csv_sink(spark, out, schema)


def feed_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the origination feed runs: per UTC arrival day, the lag behind the file-name date.

    ``lines`` received that day, ``named_lines`` whose file name carries a
    date, ``avg_lag_days`` and ``max_lag_days`` (arrival day minus file
    date, over named lines) and ``late_lines`` (lag of two days or more).
    """
    lines = read_loan_lines(spark, data_dir).select("file_name", "received_at")
    lag = F.datediff(arrival_day(), file_date())
    return lines.groupBy(arrival_day().alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(lag).alias("named_lines"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag >= 2).alias("late_lines"),
    )
