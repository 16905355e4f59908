"""The raw origination feed: headerless comma-separated loan lines.

Each row of the feed table is one received text line together with the
file it came in and when it landed.  A line is *valid* when, after one
trailing carriage return is dropped, it parses as CSV (comma separator,
double-quote quoting, a doubled quote standing for one) into exactly 42
fields and its first field, ``loan_id``, is an integer.  Empty fields are
missing values; a field that does not parse as its column's type is
missing too; text is kept exactly as delivered.

Parsing runs inside the JVM with Spark's own CSV reader (``from_csv``)
within the scan's whole-stage-generated stage; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.schema import LOAN_COLUMN_NAMES, LOAN_COLUMNS, LOAN_TEXT_SCHEMA

N_FIELDS = len(LOAN_COLUMNS)

# Spark's CSV reader fails the task when a line has more fields than this,
# so longer lines are screened before parsing.
_MAX_COLUMNS = 20480

_CORRUPT = "_malformed"

_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"(?=,|$)'

# Spellings that Java reads as numbers but a data file does not mean as such:
# type suffixes (12d) and hexadecimal (0x1p3).
_JAVA_NUMBER = r"(?i)^\s*[-+]?(?:0x.*|.*[0-9.][df])\s*$"

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(_MAX_COLUMNS),
}

_PARSE_DDL = ", ".join(f"`{f.name}` STRING" for f in LOAN_TEXT_SCHEMA.fields) + f", `{_CORRUPT}` STRING"


def drop_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, if there is one."""
    return F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def _comma_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def _parseable(text: Column) -> Column:
    """True when the line has exactly 42 fields, however long it is.

    A quote opens a quoted field only at the field's start; commas count
    once such fields are taken out.  Other lines never reach the CSV reader,
    which fails the task beyond its column limit.
    """
    return _comma_count(F.regexp_replace(text, _QUOTED_FIELD, "$1")) == N_FIELDS - 1


def typed_field(raw: Column, dtype: T.DataType) -> Column:
    """Type one text field; text that does not parse as the type gives null."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.NumericType):
        raw = F.when(~raw.rlike(_JAVA_NUMBER), raw)
    return raw.try_cast(dtype)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split every feed line into its 42 loan fields and judge it.

    Keeps all input columns and adds the typed loan columns plus two
    columns: ``valid`` (boolean) and ``reason`` (null for valid lines,
    otherwise why the line was rejected).  No row is dropped here, so the
    result can feed both the loan table and the quarantine.
    """
    text = drop_carriage_return(F.col(line_col))
    fields = F.when(_parseable(text), F.from_csv(text, _PARSE_DDL, _CSV_OPTIONS))
    # The one-element explode is a barrier: filters on the parsed columns
    # (such as ``valid``) cannot be pushed below it, so each line is parsed
    # once instead of once per reference to the parse.
    staged = lines.select(
        *[F.col(c) for c in lines.columns],
        F.explode(F.array(F.struct(text.alias("_text"), fields.alias("_fields")))).alias("_p"),
    ).select(*[F.col(c) for c in lines.columns], "_p._text", "_p._fields")
    typed = [typed_field(F.col(f"_fields.{name}"), dtype).alias(name) for name, dtype in LOAN_COLUMNS]
    reason = (
        F.when(F.length("_text") == 0, F.lit("empty line"))
        .when(F.col("_fields").isNull() | F.col(f"_fields.{_CORRUPT}").isNotNull(), F.lit("field count"))
        .when(typed_field(F.col("_fields.loan_id"), T.LongType()).isNull(), F.lit("loan_id not an integer"))
    )
    out = staged.select(*[F.col(c) for c in lines.columns], *typed, reason.alias("reason"))
    return out.withColumn("valid", F.col("reason").isNull())


def delivered_fields(line: str) -> Column:
    """The 42 fields of a valid line as a struct of texts, each as delivered; empty ones are null."""
    return F.from_csv(drop_carriage_return(F.col(line)), _PARSE_DDL, _CSV_OPTIONS)


def valid_loan_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed loan row per valid feed line, keeping every delivery.

    Columns: ``line_id``, ``received_at`` and the 42 loan columns.
    """
    parsed = parse_lines(lines.select("line_id", "received_at", line_col), line_col)
    return parsed.where("valid").select("line_id", "received_at", *LOAN_COLUMN_NAMES)


def invalid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine view: every line that is not a valid loan line, with why."""
    parsed = parse_lines(lines, line_col)
    return parsed.where(~F.col("valid")).select(*lines.columns, "reason")


def latest_per_loan(rows: DataFrame) -> DataFrame:
    """Keep, per ``loan_id``, the delivery with the latest ``received_at``.

    Ties on ``received_at`` go to the larger ``line_id``.  The filter on
    ``row_number() = 1`` lets Spark cut each partition down to its own top
    row per loan before the shuffle (a window group limit), so redeliveries
    are dropped map-side.
    """
    w = Window.partitionBy("loan_id").orderBy(F.col("received_at").desc(), F.col("line_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_feed_loans(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every loan in the feed.

    Valid lines only; per ``loan_id`` the latest delivery wins.  ``columns``
    narrows the loan columns carried through the shuffle (``loan_id``,
    ``line_id`` and ``received_at`` are always kept).
    """
    rows = valid_loan_rows(lines)
    if columns is not None:
        keep = ["line_id", "received_at", "loan_id"] + [c for c in columns if c not in ("loan_id", "line_id", "received_at")]
        rows = rows.select(*keep)
    return latest_per_loan(rows)
