"""Column layout of the loan book and of the raw origination feed.

The loan book has 42 columns in a fixed order; the raw feed delivers the
same 42 fields, by position, as comma-separated text lines.  Everything
else in the library refers to columns through the names defined here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 loan columns in export order, with the Spark type each one has in
# the typed loan table.  A raw feed line carries the same fields in the same
# order, so position i of a line is LOAN_COLUMNS[i].
LOAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("loan_id", T.LongType()),
    ("user_id", T.LongType()),
    ("total_loan", T.DoubleType()),
    ("year_of_loan", T.IntegerType()),
    ("interest", T.DoubleType()),
    ("monthly_payment", T.DoubleType()),
    ("class", T.StringType()),
    ("sub_class", T.StringType()),
    ("work_type", T.StringType()),
    ("employer_type", T.StringType()),
    ("industry", T.StringType()),
    ("work_year", T.StringType()),
    ("house_exist", T.IntegerType()),
    ("house_loan_status", T.IntegerType()),
    ("censor_status", T.IntegerType()),
    ("issue_date", T.StringType()),
    ("earlies_credit_mon", T.StringType()),
    ("marriage", T.IntegerType()),
    ("offsprings", T.IntegerType()),
    ("use", T.IntegerType()),
    ("post_code", T.IntegerType()),
    ("region", T.IntegerType()),
    ("debt_loan_ratio", T.DoubleType()),
    ("del_in_18month", T.DoubleType()),
    ("scoring_low", T.DoubleType()),
    ("scoring_high", T.DoubleType()),
    ("pub_dero_bankrup", T.DoubleType()),
    ("early_return", T.DoubleType()),
    ("early_return_amount", T.DoubleType()),
    ("early_return_amount_3mon", T.DoubleType()),
    ("recircle_b", T.DoubleType()),
    ("recircle_u", T.DoubleType()),
    ("initial_list_status", T.IntegerType()),
    ("title", T.IntegerType()),
    ("policy_code", T.IntegerType()),
    ("f0", T.DoubleType()),
    ("f1", T.DoubleType()),
    ("f2", T.DoubleType()),
    ("f3", T.DoubleType()),
    ("f4", T.DoubleType()),
    ("f5", T.DoubleType()),
    ("is_default", T.IntegerType()),
]

LOAN_COLUMN_NAMES: list[str] = [name for name, _ in LOAN_COLUMNS]

LOAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOAN_COLUMNS])

# The same 42 fields, all as text: how a raw line is split before typing.
LOAN_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in LOAN_COLUMN_NAMES])

LOAN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCORECARD_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), True),
        T.StructField("loan_id", T.LongType(), True),
        T.StructField("scorecard", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("decision", T.IntegerType(), True),
        T.StructField("defaulted", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

GRADE_SCALE_SCHEMA = T.StructType(
    [
        T.StructField("sub_class", T.StringType(), True),
        T.StructField("class", T.StringType(), True),
        T.StructField("grade_rank", T.IntegerType(), True),
        T.StructField("sub_rank", T.IntegerType(), True),
        T.StructField("rate_low", T.DoubleType(), True),
        T.StructField("rate_high", T.DoubleType(), True),
    ]
)

# Categorical loan columns the default model indexes, in the order the
# feature vector uses them.
CATEGORICAL_COLUMNS = ["work_type", "employer_type", "industry", "class", "sub_class"]

# Of those, the ones that enter the model one-hot encoded.
ONE_HOT_COLUMNS = ["work_type", "employer_type", "industry"]

# Grades of the loan book, best first.
GRADES = ["A", "B", "C", "D", "E", "F", "G"]


def numeric_columns() -> list[str]:
    """Names of the loan columns holding numbers."""
    return [n for n, t in LOAN_COLUMNS if not isinstance(t, T.StringType)]


def text_columns() -> list[str]:
    """Names of the loan columns holding text."""
    return [n for n, t in LOAN_COLUMNS if isinstance(t, T.StringType)]
