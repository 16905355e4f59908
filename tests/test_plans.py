"""Physical plans: what the jobs ask Spark to do, checked with the plans themselves."""

from __future__ import annotations

import pytest

from lendkit.plans import book_reports, feed_jobs, scorecards
from lendkit.sources.feed import current_feed_loans
from lendkit.sources.tables import read_loan_lines

PYTHON_OR_CROSS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")

PURE_JOBS = [
    getattr(book_reports, n)
    for n in (
        "industry_share_ranking", "default_rate_by_grade", "default_rate_by_sub_grade", "default_rate_by_industry",
        "default_rate_by_tenure", "default_rate_by_amount_band", "default_rate_by_region", "vintage_default_rates",
        "issuance_by_month", "amount_bands_by_grade", "top_borrowers", "employer_industry_crosstab",
        "duplicate_loan_rows", "rate_band_violations", "category_index_maps", "missing_value_profile",
        "loan_preview", "loan_derived_fields", "fill_missing_values", "training_weights", "loan_filter_counts",
        "tenured_status_share", "total_interest_per_user", "interest_payable_by_grade", "loan_profile_rows",
        "approx_amount_quantiles", "approx_distinct_borrowers_by_industry",
    )
] + [
    getattr(scorecards, n)
    for n in (
        "scorecard_confusion", "scorecard_metrics", "scorecard_auc", "scorecard_auc_binned",
        "scorecard_threshold_curve", "scorecard_calibration", "scorecard_metrics_by_grade",
        "latest_score_per_loan", "scorecard_agreement",
    )
] + [feed_jobs.parse_loan_lines, feed_jobs.feed_corrections, feed_jobs.feed_quality_by_file, feed_jobs.feed_latency_by_day]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final(df) -> str:
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cross_product(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in PYTHON_OR_CROSS:
        assert node not in plan, node


def test_each_feed_line_is_parsed_once(spark, sf0001):
    plan = _plan(feed_jobs.parse_loan_lines(spark, sf0001))
    assert plan.count("from_csv(") == 1


def test_current_feed_loans_drop_redeliveries_before_the_shuffle(spark, sf0001):
    plan = _plan(current_feed_loans(read_loan_lines(spark, sf0001), ["industry"]))
    assert "WindowGroupLimit" in plan


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    df = book_reports.default_rate_by_grade(spark, sf0001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<loan_id:bigint,class:string,is_default:int>" in formatted


def test_chart_data_scans_the_loan_book_once(spark, sf0001):
    assert _final(book_reports.loan_profile_rows(spark, sf0001)).count("FileScan parquet") == 1


def test_confusion_counts_scan_once(spark, sf0001):
    assert _final(scorecards.scorecard_confusion(spark, sf0001)).count("FileScan parquet") == 1
