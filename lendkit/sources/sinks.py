"""Report sinks: where finished results are written.

Each writer refuses to overwrite an existing output folder (Spark's
``errorifexists`` save mode), writes with Spark's executors in parallel,
and has a matching reader so a job can hand back exactly what it wrote.
Text is written exactly: leading and trailing spaces are kept and nulls
become empty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "lineSep": "\n",
}

# Fields may hold line feeds; with a fixed separator every other character is plain text.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true"}


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a folder of headerless CSV parts; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def sink_csv_export(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header line; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**{**CSV_WRITE_OPTIONS, "header": "true", "emptyValue": ""}).csv(path)


def read_csv_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`sink_csv`."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def sink_ranked_text(df: DataFrame, path: str, key: str, count: str, order: list) -> None:
    """Write ``key<TAB>count`` lines in rank order; fails if ``path`` exists.

    The global sort range-partitions the rows, so part files taken in name
    order list the keys in rank order.  A null key is written as empty text.
    A line feed in a key is written as ``\\n`` and a backslash as two.
    """
    escaped = F.replace(F.replace(F.col(key), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    line = F.concat(F.coalesce(escaped, F.lit("")), F.lit("\t"), F.col(count).cast("string"))
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_ranked_text(spark: SparkSession, path: str, key: str = "key", count: str = "count") -> DataFrame:
    """Read back ``key<TAB>count`` lines; an empty key is null."""
    raw = spark.read.text(path, lineSep="\n")
    n = F.substring_index("value", "\t", -1)
    k = F.substr("value", F.lit(1), F.length("value") - F.length(n) - 1)
    # Escaped backslashes are set aside, so that what is left of "\\n" is a line feed.
    parts = F.transform(F.split(k, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    k = F.array_join(parts, "\\")
    return raw.select(F.when(k == "", None).otherwise(k).alias(key), n.cast("bigint").alias(count))


def sink_histogram_text(df: DataFrame, path: str, lo: str = "lo", hi: str = "hi", count: str = "count") -> None:
    """Write one ``((lo,hi),count)`` line per bucket; fails if ``path`` exists."""
    line = F.format_string("((%d,%d),%d)", F.col(lo), F.col(hi), F.col(count))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_histogram_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``((lo,hi),count)`` lines as ``lo, hi, count``."""
    pattern = r"^\(\((-?\d+),(-?\d+)\),(\d+)\)$"
    raw = spark.read.text(path)
    return raw.select(
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("lo"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("hi"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("count"),
    )


def sink_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a parquet table (vector and array columns included)."""
    df.write.mode(mode).parquet(path)


def sink_training_rows(df: DataFrame, path: str, by: Sequence[str] = (), file_rows: int = 10_000) -> None:
    """Write a parquet table that models are trained on, in files of at most ``file_rows`` rows.

    Spark deals files out to tasks by their stored size.  Loans and their
    vectors take ten times as much memory as they take on disk, so a task that
    reads large files would cache a gigabyte.  A small file counts as 4 MB more
    than it holds (``spark.sql.files.openCostInBytes``), which limits the rows
    of a task however large the table is.
    """
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).partitionBy(*by).parquet(path)
