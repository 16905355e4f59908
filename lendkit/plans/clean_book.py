"""The loan book made ready for analysis: repaired rates, one spelling per industry, typed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import credit_month, fold_case, parse_issue_date, rate_in_percent, tenure_years, tidy_name
from lendkit.operators.dedup import unique_loans
from lendkit.schema import LOAN_COLUMN_NAMES
from lendkit.session import new_output_dir
from lendkit.sources.sinks import sink_table
from lendkit.sources.tables import read_loans


def common_spellings(names: DataFrame, name: str) -> DataFrame:
    """``folded, spelling``: for names equal but for letter case, the spelling most rows have.

    Ties go to the spelling that is first in code-point order.  Rows are counted
    per spelling before any of them meet, so a name that most rows share
    weighs no more than a rare one.
    """
    counts = names.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    spellings = counts.select(fold_case(name).alias("folded"), F.col(name).alias("spelling"), "n")
    best = Window.partitionBy("folded").orderBy(F.desc("n"), F.asc("spelling"))
    return spellings.withColumn("turn", F.row_number().over(best)).where("turn = 1").select("folded", "spelling")


def cleaned_loans(loan_rows: DataFrame) -> DataFrame:
    """One row per loan with the columns of the book, five of them cleaned.

    * ``interest``: rates keyed as a fraction become percent.
    * ``industry``: HTML ampersands and white space are tidied, then names that
      differ in letter case only take the most common spelling.
    * ``work_year``: years of employment; ``issue_date``: a date, null unless
      it is a real one; ``earlies_credit_mon``: the first day of that month.
    """
    industry = tidy_name("industry")
    spellings = common_spellings(unique_loans(loan_rows, ["industry"]).select(industry.alias("industry")), "industry")
    cleaned = unique_loans(loan_rows).withColumns(
        {
            "interest": rate_in_percent("interest"),
            "industry": industry,
            "work_year": tenure_years("work_year"),
            "issue_date": parse_issue_date("issue_date"),
            "earlies_credit_mon": credit_month("earlies_credit_mon"),
        }
    )
    named = cleaned.join(spellings, fold_case("industry") == F.col("folded"), "left")
    return named.withColumn("industry", F.col("spelling")).select(*LOAN_COLUMN_NAMES)


def clean_loan_book(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the cleaned loan book and return the stored table."""
    path = output_dir or new_output_dir(spark, "clean_loan_book")
    sink_table(cleaned_loans(read_loans(spark, data_dir)), path)
    return spark.read.parquet(path)
