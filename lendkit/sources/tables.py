"""Readers for the stored tables of the loan book.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame over one parquet table, so filters and column choices made later
reach the parquet scan (predicate pushdown and column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkit.schema import LOAN_COLUMN_NAMES
from lendkit.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book, one row per stored loan row (copies included), 42 columns."""
    return read_table(spark, data_dir, "loans").select(*LOAN_COLUMN_NAMES)


def read_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw origination feed: ``line_id, file_name, received_at, line``."""
    return read_table(spark, data_dir, "loan_lines").select("line_id", "file_name", "received_at", "line")


def read_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """External scorecard results with observed outcomes."""
    return read_table(spark, data_dir, "scorecard_results")


def read_grade_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sub-grade reference table (35 rows)."""
    return read_table(spark, data_dir, "grade_scale")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors by id: ``vec_id, embedding``."""
    return read_table(spark, data_dir, "embeddings")
