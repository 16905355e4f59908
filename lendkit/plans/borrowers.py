"""What was known about a borrower on the day each of their loans was issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import exact_amount, parse_issue_date
from lendkit.operators.dedup import unique_loans
from lendkit.sources.tables import read_loans


def borrower_history(loans: DataFrame) -> DataFrame:
    """``loan_id, user_id`` and the state of the borrower's earlier loans on the issue day.

    ``loans`` has one row per loan.  Earlier loans were issued on an earlier
    day.  A loan ends ``year_of_loan`` years after its issue day, or never when
    that term is missing or outside 1 to 50.  Its outcome is known from its end
    on.  Everything is null for loans without a real issue date.

    Starts and ends are first added up per borrower and day.  The running
    totals then see at most one row per calendar day, however many loans an
    account holds, and each loan looks up the totals of its own day.
    """
    term = F.col("year_of_loan")
    dated = loans.withColumn("day", parse_issue_date("issue_date"))
    amount = F.coalesce(exact_amount("total_loan"), F.lit(0).cast("decimal(30,6)"))
    end = F.when(term.between(1, 50), F.add_months("day", 12 * term))
    none = F.lit(0).cast("decimal(30,6)")
    start = [F.col("day").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended"), amount.alias("lent"), none.alias("returned"), F.lit(0).alias("defaulted")]
    finish = [end.alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended"), none.alias("lent"), amount.alias("returned"), (F.col("is_default") == 1).cast("int").alias("defaulted")]
    events = dated.select("user_id", F.inline(F.array(F.struct(*start), F.struct(*finish)))).where("day IS NOT NULL")
    days = events.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in ("started", "ended", "lent", "returned", "defaulted")])

    by_day = Window.partitionBy("user_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = F.coalesce(F.sum("started").over(before), F.lit(0))
    lent = F.coalesce(F.sum("lent").over(before), none)
    history = days.select(
        "user_id",
        "day",
        prior.alias("prior_loans"),
        F.datediff("day", F.max(F.when(F.col("started") > 0, F.col("day"))).over(before)).alias("days_since_last"),
        (prior - F.sum("ended").over(so_far)).alias("open_loans"),
        (lent - F.sum("returned").over(so_far)).cast("double").alias("open_principal"),
        F.sum("defaulted").over(so_far).alias("known_defaults"),
    )
    return dated.select("loan_id", "user_id", "day").join(history, ["user_id", "day"], "left").select(
        "loan_id", "user_id", "prior_loans", "days_since_last", "open_loans", "open_principal", "known_defaults"
    )


def borrower_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan of the book, its borrower's earlier loans as they stood on the issue day.

    Inputs for default models that must not see the future: later loans and
    later outcomes never change a row.
    """
    columns = ["user_id", "issue_date", "year_of_loan", "total_loan", "is_default"]
    return borrower_history(unique_loans(read_loans(spark, data_dir), columns))
