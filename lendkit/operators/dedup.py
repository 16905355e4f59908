"""De-duplication of the loan book.

The loan book may store a loan more than once; rows that share a
``loan_id`` are identical copies.  Reports count each loan once, so they
start from :func:`unique_loans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_loans(loans: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per loan, keeping only ``columns`` (plus ``loan_id``).

    Narrowing first means only the columns a report needs are shuffled.
    Because copies are identical, a ``distinct`` over the narrowed row is the
    same as keeping one row per ``loan_id``; it is planned as a hash
    aggregate with a map-side partial step and hash-partitions on the whole
    row, so no single loan or borrower can skew it.
    """
    if columns is None:
        cols = loans.columns
    else:
        cols = ["loan_id"] + [c for c in columns if c != "loan_id"]
    return loans.select(*cols).distinct()


def duplicate_loan_ids(loans: DataFrame) -> DataFrame:
    """``loan_id, copies`` for every loan number stored in two or more rows."""
    return (
        loans.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
