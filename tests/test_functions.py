"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

from lendkit.functions.columns import (
    amount_band,
    amount_bucket,
    bucket_label,
    fold_case,
    interest_payable,
    issue_year,
    month_index,
    tenure_years,
)
from lendkit.operators.cleaning import fill_missing


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_amount_bucket_rounds_half_to_even(spark):
    vals = [999.4, 999.5, 1000.0, 40000.0, -0.5, -0.6, 1000.5, None, float("nan")]
    got = _one(spark, vals, "x double", amount_bucket("x"))
    assert got == [0, 1000, 1000, 40000, 0, -1000, 1000, None, None]
    assert _one(spark, [2.5], "x double", amount_bucket("x", 1)) == [2]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(12000, 13000), (None, 1)], "lo long, hi long")
    assert [r[0] for r in df.select(bucket_label("lo", "hi")).collect()] == ["(12000,13000)", None]
    assert [r[0] for r in df.select(bucket_label("lo", "hi", "dash")).collect()] == ["12000-13000", None]


def test_amount_band(spark):
    vals = [0.0, 1999.99, 2000.0, 39999.5, 40000.0, -1.0, None, float("nan")]
    assert _one(spark, vals, "x double", amount_band("x")) == [1, 1, 2, 20, None, None, None, None]


def test_tenure_years(spark):
    vals = [None, "", "< 1 year", "1 year", "6 years", "10+ years", "-1", "n/a", "5+ years"]
    assert _one(spark, vals, "x string", tenure_years("x")) == [0, 0, 0, 1, 6, 10, -1, None, None]


def test_month_index(spark):
    vals = [None, "-1", "2007-07-01", "2007-06-30", "2007-07-31", "2016-1-5", "2018-12-01", "2016-02-30", "2016-10"]
    assert _one(spark, vals, "x string", month_index("x")) == [0, 0, 0, -1, 1, 103, 139, None, None]
    assert _one(spark, ["2016-1-5", "2016-02-30"], "x string", issue_year("x")) == [2016, None]


def test_fold_case_keeps_spaces(spark):
    vals = ["Finance ", "FINANCE", "Culture & Sports 文体", None]
    assert _one(spark, vals, "x string", fold_case("x")) == ["finance ", "finance", "culture & sports 文体", None]


def test_interest_payable(spark):
    df = spark.createDataFrame([(3, 350.0, 12000.0), (3, None, 1.0)], "t int, m double, p double")
    assert [r[0] for r in df.select(interest_payable("t", "m", "p")).collect()] == [600.0, None]


def test_fill_missing_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, float("nan"), None, ""), (1, 2.0, "a", "b")], "a int, b double, c string, d string")
    got = [tuple(r) for r in fill_missing(df).collect()]
    assert got == [(-1, -1.0, "-1", ""), (1, 2.0, "a", "b")]
    assert [(f.name, f.dataType) for f in fill_missing(df).schema] == [(f.name, f.dataType) for f in df.schema]


def test_no_python_udf_in_report_plans(spark, sf0001):
    from lendkit.plans import book_reports

    plan = book_reports.default_rate_by_tenure(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = book_reports.issuance_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
