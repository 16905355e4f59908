"""CSV exports of the loan book, loaded as typed tables and open to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkit.sources.delimited import scan_csv_with_header
from lendkit.sources.views import sql_view


def load_loan_export(spark: SparkSession, path: str, query: str = "SELECT * FROM loan") -> DataFrame:
    """Load a CSV export of the loan book and answer ``query`` over it.

    The export (a file or a folder of files, each with a header line) is
    registered as the view ``loan`` with the columns and types of the stored
    loan book; the default query returns all of it, one row per exported row.
    Columns are found by name, text is kept exactly, and empty fields are null.
    """
    return sql_view(scan_csv_with_header(spark, path), query, "loan")
