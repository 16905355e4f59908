"""The history of every loan: what the book and the raw feed said about it, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.schema import LOAN_COLUMN_NAMES
from lendkit.session import new_output_dir
from lendkit.sources.feed import valid_loan_rows
from lendkit.sources.sinks import sink_table
from lendkit.sources.tables import read_loan_lines, read_loans


def loan_versions(book: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of every loan, with the period in which it held.

    A loan's states are its row in the book, then its valid feed lines in order
    of arrival (ties by ``line_id``).  A state that differs from the one before
    it opens a version, so a value that changes and later changes back gives
    two more versions, and re-deliveries give none.  Null equals null, NaN
    equals NaN.  Copies of a book row are equal states as well, so they need
    no de-duplication of their own: one shuffle by loan serves the
    comparison, the numbering and the periods.

    Adds ``version`` (from 1), ``valid_from`` (arrival of the line; null for
    the book's row) and ``valid_to`` (null for the version that still holds).
    """
    stored = book.select(*LOAN_COLUMN_NAMES, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("line_id"))
    fed = valid_loan_rows(lines).select(*LOAN_COLUMN_NAMES, F.col("received_at").alias("valid_from"), "line_id")
    in_order = Window.partitionBy("loan_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("line_id").asc_nulls_first())
    state = F.struct(*[c for c in LOAN_COLUMN_NAMES if c != "loan_id"])
    # No state is null, so the first one differs from the missing one before it.
    changed = ~state.eqNullSafe(F.lag(state).over(in_order))
    versions = stored.unionByName(fed).withColumn("_changed", changed).where("_changed")
    return versions.select(
        *LOAN_COLUMN_NAMES,
        F.row_number().over(in_order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def loan_version_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the history of the loan book under the raw feed's changes, and return the stored table."""
    path = output_dir or new_output_dir(spark, "loan_version_history")
    sink_table(loan_versions(read_loans(spark, data_dir), read_loan_lines(spark, data_dir)), path)
    return spark.read.parquet(path)
