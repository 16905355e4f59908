"""Column expressions for loan fields.

All of these are built from Spark's own functions, so they run inside the
JVM (compiled by whole-stage code generation); none needs a Python UDF.  Each takes
and returns a :class:`pyspark.sql.Column`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# First day of the issue-month scale: issue months count whole 30-day
# periods from this date.
ISSUE_EPOCH = datetime.date(2007, 7, 1)

# Length of one "issue month" in days.
ISSUE_PERIOD_DAYS = 30

# Valid issue date text: year, then a 1- or 2-digit month and day.
_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Lower-case text by Unicode rules; no trimming or other clean-up."""
    return F.lower(_col(c))


def amount_bucket(c: Column | str, width: int = 1000) -> Column:
    """Lower edge of the amount's bucket: round half to even, then floor to ``width``.

    999.5 rounds to 1000 and lands in the 1000 bucket; -0.5 rounds to 0;
    -0.6 rounds to -1 and lands in the -1000 bucket.  Null, NaN and amounts
    whose bucket is beyond a 64-bit integer give null.
    """
    c = _col(c).cast("double")
    rounded = F.bround(c, 0)
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) >= 9e18), F.lit(None).cast("bigint")).otherwise(
        (F.floor(rounded / F.lit(width)) * F.lit(width)).cast("bigint")
    )


def bucket_label(lo: Column | str, hi: Column | str, style: str = "paren") -> Column:
    """Text label of a bucket: ``(lo,hi)`` (``style="paren"``) or ``lo-hi`` (``style="dash"``)."""
    lo, hi = _col(lo), _col(hi)
    fmt = "(%d,%d)" if style == "paren" else "%d-%d"
    return F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string(fmt, lo.cast("bigint"), hi.cast("bigint"))
    )


def edges_below(edges: Column | str, value: Column | str, most: int) -> Column:
    """How many of the ascending ``edges`` (an array of at most ``most``) are smaller than ``value``.

    A binary search: each step doubles down on half of the edges that are left.
    """
    edges, value = _col(edges), _col(value)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda found, step: found + F.when(F.get(edges, found + step - 1) < value, step).otherwise(0))


def amount_band(c: Column | str, lo: float = 0.0, width: float = 2000.0, n: int = 20) -> Column:
    """Band number 1..n of the raw amount on ``[lo + width*(b-1), lo + width*b)``.

    Amounts outside ``[lo, lo + n*width)``, null and NaN give null.
    """
    c = _col(c).cast("double")
    hi = lo + width * n
    inside = c.isNotNull() & ~F.isnan(c) & (c >= F.lit(lo)) & (c < F.lit(hi))
    return F.when(inside, (F.floor((c - F.lit(lo)) / F.lit(width)) + 1).cast("int"))


def tenure_years(c: Column | str) -> Column:
    """Years of employment from text such as ``3 years``, ``10+ years`` or ``< 1 year``.

    Null, empty text, or text starting with ``<`` gives 0; a first
    space-separated token of ``10+`` gives 10; a first token that is an
    integer gives that integer; anything else gives null.
    """
    c = _col(c)
    token = F.substring_index(c, " ", 1)
    return (
        F.when(c.isNull() | (c == F.lit("")) | c.startswith("<"), F.lit(0))
        .when(token == F.lit("10+"), F.lit(10))
        .otherwise(F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("int")))
    )


def parse_issue_date(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """The issue date as a DATE, or null when the text is not a real Y-M-D date.

    One- or two-digit months and days are accepted (``2016-1-5``); an
    impossible day (``2016-02-30``) or a bare month (``2016-10``) gives null.
    A column that is already a DATE is passed through.
    """
    c = _col(c)
    if isinstance(dtype, T.DateType):
        return c
    return F.when(c.rlike(_YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def credit_month(c: Column | str) -> Column:
    """First day of a month such as ``Aug-2001``, or with the year first, ``1-Aug`` or ``98-Aug``.

    Months are English abbreviations in any letter case.  Years before the
    month have one or two digits: up to 19 they are in the 2000s, else in the
    1900s.  Anything else gives null.
    """
    c = _col(c)
    month_first = r"^([A-Za-z]{3})-([0-9]{4})$"
    year_first = r"^([0-9]{1,2})-([A-Za-z]{3})$"
    short = F.regexp_extract(c, year_first, 1).try_cast("int")
    year = F.when(short <= 19, short + 2000).otherwise(short + 1900).cast("string")
    text = F.when(c.rlike(month_first), F.concat(F.lit("1-"), c)).when(
        c.rlike(year_first), F.concat(F.lit("1-"), F.regexp_extract(c, year_first, 2), F.lit("-"), year)
    )
    return F.try_to_date(F.initcap(F.replace(text, F.lit("-"), F.lit(" "))), "d MMM yyyy")


def rate_in_percent(c: Column | str) -> Column:
    """A yearly rate in percent; rates between 0 and 1 were keyed as a fraction (0.1234 for 12.34)."""
    c = _col(c)
    return F.when((c > 0) & (c < 1), c * 100).otherwise(c)


def tidy_name(c: Column | str) -> Column:
    """A typed name with ``&amp;`` as ``&``, single spaces for any white space, and none at its ends."""
    spaced = F.regexp_replace(F.replace(_col(c), F.lit("&amp;"), F.lit("&")), r"(?U)\s+", " ")
    return F.trim(spaced)


def month_index(c: Column | str, dtype: T.DataType | None = None, epoch: datetime.date = ISSUE_EPOCH) -> Column:
    """Whole 30-day periods from ``epoch`` to the issue date, floored.

    2007-06-30 gives -1 and 2018-12-01 gives 139.  A missing date (null, or
    the fill text ``-1``) gives 0, the epoch's own period; text that is not a
    real date gives null.
    """
    c = _col(c)
    missing = c.isNull() if isinstance(dtype, T.DateType) else (c.isNull() | (c == F.lit("-1")))
    days = F.datediff(parse_issue_date(c, dtype), F.lit(epoch))
    return F.when(missing, F.lit(0)).otherwise(F.floor(days / F.lit(ISSUE_PERIOD_DAYS)).cast("int"))


def issue_year(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Calendar year of a real issue date, else null."""
    return F.year(parse_issue_date(c, dtype))


def interest_payable(
    term_years: Column | str = "year_of_loan",
    monthly_payment: Column | str = "monthly_payment",
    principal: Column | str = "total_loan",
) -> Column:
    """Total interest over the loan's life: ``term * monthly_payment * 12 - principal``.

    Null when any operand is null.
    """
    return (
        _col(term_years).cast("double") * _col(monthly_payment).cast("double") * F.lit(12.0)
        - _col(principal).cast("double")
    )


def finite(c: Column | str) -> Column:
    """The number itself, or null where it is NaN or infinite."""
    c = _col(c).cast("double")
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def exact_amount(c: Column | str) -> Column:
    """An amount as a decimal with six places, whose sums carry no rounding errors.

    Null for NaN, infinite values and amounts of 10^24 or more.
    """
    return finite(c).try_cast("decimal(30,6)")


def is_positive(c: Column | str) -> Column:
    """1 when the value equals 1, else 0 (null counts as 0)."""
    return F.when(_col(c) == F.lit(1), F.lit(1)).otherwise(F.lit(0))


def class_weight(label: Column | str, pos: float = 0.7, neg: float = 0.3) -> Column:
    """Training weight from the label: ``pos`` for 1, ``neg`` for anything else."""
    return F.when(_col(label) == F.lit(1), F.lit(pos)).otherwise(F.lit(neg))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def arrival_day(received_at: Column | str = "received_at") -> Column:
    """UTC calendar day of an arrival time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(received_at)) / F.lit(86400)).cast("int"))


def file_date(file_name: Column | str = "file_name") -> Column:
    """Date in an export file name ``orig_YYYYMMDD_...``; null when the name has none."""
    return F.try_to_date(F.regexp_extract(_col(file_name), r"^orig_([0-9]{8})_", 1), "yyyyMMdd")
