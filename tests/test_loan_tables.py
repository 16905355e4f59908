"""Loan exports, the history of loans, the cleaned book and its calendar."""

from __future__ import annotations

import datetime
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import normalized
from lendkit.functions.columns import credit_month, edges_below, tidy_name
from lendkit.plans.book_reports import instalment_calendar
from lendkit.plans.clean_book import common_spellings
from lendkit.plans.feed_jobs import merged_loan_book, parse_loan_lines
from lendkit.plans.loan_exports import load_loan_export
from lendkit.plans.loan_history import loan_version_history, loan_versions
from lendkit.schema import LOAN_COLUMN_NAMES, LOAN_LINES_SCHEMA, LOAN_SCHEMA
from lendkit.sources.sinks import sink_csv_export
from lendkit.sources.tables import read_loans


def loans_of(spark, rows: list[dict]):
    """Loan rows from a few given fields each."""
    return spark.createDataFrame([tuple(r.get(n) for n in LOAN_COLUMN_NAMES) for r in rows], LOAN_SCHEMA)


def test_export_keeps_every_text_and_number(spark, tmp_path):
    # Deliberately awkward texts, made up for the test.
    texts = ["a\nb", "a\r\nb", "\rx", " lead", "trail ", 'q"u"o', "back\\slash", '\\"', "a,b", "ü x", "", "-1", "2016-02-30", None, '"', "x\\\ny"]
    numbers = [math.inf, -math.inf, math.nan, 0.1, None, 1e300]
    rows = [{"loan_id": i, "industry": t, "issue_date": t, "interest": numbers[i % 6], "is_default": i % 2} for i, t in enumerate(texts)]
    rows.append(rows[0])
    path = str(tmp_path / "export")
    sink_csv_export(loans_of(spark, rows).select(*reversed(LOAN_COLUMN_NAMES)).repartition(3), path)
    back = load_loan_export(spark, path)
    assert back.schema == LOAN_SCHEMA
    expected = [tuple((r.get(n) if r.get(n) != "" else None) for n in LOAN_COLUMN_NAMES) for r in rows]
    assert normalized(back.collect()) == normalized(expected)
    assert load_loan_export(spark, path, "SELECT count(*) AS n FROM loan WHERE industry = 'a\nb'").first().n == 2


def test_export_without_a_column_is_refused(spark, tmp_path):
    path = str(tmp_path / "export")
    sink_csv_export(loans_of(spark, [{"loan_id": 1}]).drop("interest", "f5"), path)
    with pytest.raises(ValueError, match="interest, f5"):
        load_loan_export(spark, path)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_matches_a_plain_replay(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fields = [n for n in LOAN_COLUMN_NAMES if n != "loan_id"]
    plain = lambda r: tuple("nan" if isinstance(r[n], float) and math.isnan(r[n]) else r[n] for n in fields)
    states: dict[int, list] = {}
    for r in pq.read_table(os.path.join(folder, "loans.parquet")).to_pylist():
        states[r["loan_id"]] = [(None, plain(r))]
    fed = sorted(parse_loan_lines(spark, folder).collect(), key=lambda r: (r.received_at, r.line_id))
    for r in fed:
        states.setdefault(r.loan_id, []).append((r.received_at, plain(r)))
    expected = []
    for loan, seen in states.items():
        versions = [s for i, s in enumerate(seen) if i == 0 or s[1] != seen[i - 1][1]]
        ends = [at for at, _ in versions[1:]] + [None]
        expected += [(loan, i + 1, at, end, *values) for i, ((at, values), end) in enumerate(zip(versions, ends))]
    got = loan_version_history(spark, folder)
    assert normalized(got.select("loan_id", "version", "valid_from", "valid_to", *fields).collect()) == normalized(expected)
    assert normalized(got.where("valid_to is null").select(*LOAN_COLUMN_NAMES).collect()) == normalized(merged_loan_book(spark, folder).select(*LOAN_COLUMN_NAMES).collect())


def test_history_shows_a_value_that_changes_back(spark):
    # Made-up feed lines: loan 7 goes from 0 to 1 and back, with one re-delivery.
    line = lambda default: "7" + "," * 41 + str(default)
    at = lambda day: datetime.datetime(2020, 1, day)
    lines = [(i, "f", at(i), line(d)) for i, d in ((1, 1), (2, 1), (3, 0), (4, 0))]
    book = loans_of(spark, [{"loan_id": 7, "is_default": 0}] * 2)
    got = loan_versions(book, spark.createDataFrame(lines, LOAN_LINES_SCHEMA)).orderBy("version").collect()
    assert [(r.version, r.is_default, r.valid_from, r.valid_to) for r in got] == [(1, 0, None, at(1)), (2, 1, at(1), at(3)), (3, 0, at(3), None)]


def test_credit_months_in_both_orders(spark):
    cases = {"Aug-2001": (2001, 8), "aUG-1999": (1999, 8), "1-Aug": (2001, 8), "01-Sep": (2001, 9), "0-Jan": (2000, 1), "19-dec": (2019, 12), "20-Dec": (1920, 12), "98-Aug": (1998, 8)}
    wrong = ["Aug-98", "Aux-2001", "2001-Aug", "", " 1-Aug", "123-Aug", None]
    df = spark.createDataFrame([(t,) for t in [*cases, *wrong]], "t string")
    got = {r.t: r.d for r in df.select("t", credit_month("t").alias("d")).collect()}
    assert got == {t: datetime.date(*ym, 1) for t, ym in cases.items()} | dict.fromkeys(wrong)


def test_spellings_are_settled_by_majority_then_code_points(spark):
    names = [" Oil  &amp;  gas ", "oil & gas", "Oil & gas", "Bank", "bank", "BANK", "é", None]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(tidy_name("name").alias("name"))
    got = {r.folded: r.spelling for r in common_spellings(df, "name").collect()}
    assert got == {"oil & gas": "Oil & gas", "bank": "BANK", "é": "é"}


def test_calendar_counts_every_instalment_once(spark, odd):
    due = instalment_calendar(spark, odd)
    total = due.agg(F.sum("instalments")).first()[0]
    real = F.try_to_date("issue_date", "yyyy-M-d").isNotNull() & F.col("issue_date").rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    kept = read_loans(spark, odd).distinct().where(real & F.col("monthly_payment").isNotNull() & ~F.isnan("monthly_payment") & F.col("year_of_loan").between(1, 50))
    assert total == kept.agg(F.sum(F.col("year_of_loan") * 12)).first()[0]
    assert due.select("due_month").distinct().count() == due.count()


def test_edges_below_counts_smaller_edges(spark):
    edges = [1.0, 2.0, 2.0, 3.5, 9.0]
    values = [-1.0, 1.0, 1.5, 2.0, 2.1, 3.5, 9.0, 9.1, math.inf]
    df = spark.createDataFrame([(v, edges[:n]) for v in values for n in range(6)], "v double, e array<double>")
    for r in df.select("v", "e", edges_below("e", "v", 5).alias("n")).collect():
        assert r.n == sum(e < r.v for e in r.e)
