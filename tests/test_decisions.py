"""Approvals, provisions, reasons, points and bursts, against plain computations over the folder of odd rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import normalized
from lendkit.operators.ranking import with_positions
from lendkit.plans import decisions, points
from lendkit.plans.borrowers import borrower_history
from lendkit.schema import CATEGORICAL_COLUMNS
from lendkit.sources.feed import current_feed_loans, valid_loan_rows
from lendkit.sources.tables import read_loan_lines, read_loans
from lendkit.streaming import feed_streams


def finite_sum(values):
    return sum(v for v in values if v is not None and math.isfinite(v))


def test_positions_follow_the_order(spark, tmp_path):
    rows = spark.range(1000).withColumn("score", F.when(F.col("id") % 10 > 0, F.col("id") % 7))
    got = with_positions(rows, [F.asc_nulls_last("score"), F.asc("id")], str(tmp_path / "ranked")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.id for r in got] == sorted(range(1000), key=lambda i: (i % 10 == 0, i % 7 if i % 10 else 0, i))


def test_approvals_match_a_sorted_list(spark, odd, tmp_path):
    curve = sorted(decisions.approval_profit_curve(spark, odd, str(tmp_path / "run")).collect())
    scores = {r.loan_id: r.score for r in spark.read.parquet(str(tmp_path / "run" / "scores")).collect()}
    columns = ["loan_id", "total_loan", "year_of_loan", "monthly_payment", "is_default"]
    loans = sorted(read_loans(spark, odd).select(columns).distinct().collect(), key=lambda r: (scores[r.loan_id], r.loan_id))
    assert [r.approved_pct for r in curve] == list(range(5, 101, 5))
    for row in curve:
        taken = loans[: -(-row.approved_pct * len(loans) // 100)]
        repaid = [r for r in taken if r.is_default != 1 and None not in (r.total_loan, r.year_of_loan, r.monthly_payment)]
        earned = finite_sum(r.year_of_loan * r.monthly_payment * 12 - r.total_loan for r in repaid)
        lost = finite_sum(r.total_loan for r in taken if r.is_default == 1)
        assert (row.loans, row.defaults) == (len(taken), sum(r.is_default == 1 for r in taken))
        assert (row.interest_earned, row.principal_lost, row.profit) == pytest.approx((earned, lost, earned - lost))
    best = max(curve, key=lambda r: (r.profit, -r.approved_pct))
    assert [r.approved_pct for r in curve if r.best] == [best.approved_pct]


def test_forecast_expects_as_many_defaults_as_the_book_has(spark, odd, tmp_path):
    rows = {r["class"]: r for r in decisions.feed_loss_forecast(spark, odd, str(tmp_path / "run")).collect()}
    feed = current_feed_loans(read_loan_lines(spark, odd)).select("class", "total_loan", "is_default").collect()
    assert set(rows) == {r["class"] for r in feed}
    for grade, row in rows.items():
        own = [r for r in feed if r["class"] == grade]
        assert row.loans == len(own) and row.principal == pytest.approx(finite_sum(r.total_loan for r in own))
        assert 0 < row.expected_defaults < row.loans and 0 <= row.expected_loss <= row.principal
    # Feed loans default about as often as those of the book.
    assert sum(r.expected_defaults for r in rows.values()) == pytest.approx(sum(r.is_default == 1 for r in feed), rel=0.15)


def test_points_cover_every_loan_and_tell_risk(spark, odd, tmp_path):
    table = points.points_scorecard(spark, odd, str(tmp_path / "run")).collect()
    loans = spark.read.parquet(str(tmp_path / "run" / "inputs")).collect()
    totals = np.zeros(len(loans))
    for c in points.FEATURE_SOURCE_COLUMNS:
        own = [r for r in table if r.column_name == c]
        bins = {r.value: r for r in own} if c in CATEGORICAL_COLUMNS else {r.bin: r for r in own}
        numbered = sorted((r.bin, math.inf if r.up_to is None else r.up_to) for r in own if r.bin is not None)
        given = {key: r.points for key, r in bins.items()}
        counted = dict.fromkeys(bins, 0)
        for i, loan in enumerate(loans):
            key = loan[c]
            if c not in CATEGORICAL_COLUMNS and key is not None:
                key = None if math.isnan(key) else next(b for b, up_to in numbered if key <= up_to)
            counted[key] += 1
            totals[i] += given[key]
        assert counted == {key: r.loans for key, r in bins.items()}
    bad = np.array([loan.is_default == 1 for loan in loans])
    assert totals[~bad].mean() - totals[bad].mean() > 10


def test_a_busy_account_is_summed_by_day(spark):
    day = datetime.date(2010, 1, 1)
    rows = [(i, 1, str(day + datetime.timedelta(days=i % 50)), 1, 0.1, 1) for i in range(5000)] + [(5000, 1, "2012-02-30", 1, 1.0, 0), (5001, 1, "2011-01-02", 3, 1.0, 0)]
    loans = spark.createDataFrame(rows, "loan_id bigint, user_id bigint, issue_date string, year_of_loan int, total_loan double, is_default int")
    got = {r.loan_id: tuple(r)[2:] for r in borrower_history(loans).collect()}
    assert got[0] == (0, None, 0, 0.0, 0) and got[51] == (100, 1, 100, 10.0, 0)
    assert got[5000] == (None,) * 5
    assert got[5001] == (5000, 317, 4800, 480.0, 200)


@pytest.mark.parametrize("stopped", [False, True])
def test_bursts_equal_a_plain_walk_over_the_feed(spark, odd, tmp_path, stopped):
    lines = read_loan_lines(spark, odd)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines.where("line_id % 3 = 0").repartition(2).write.mode("append").parquet(landing)
    if stopped:
        feed_streams.stream_loan_bursts(spark, odd, out, source=landing)
    lines.where("line_id % 3 != 0").repartition(2).write.mode("append").parquet(landing)
    got = feed_streams.stream_loan_bursts(spark, odd, out, max_files=1, source=landing)

    known = {r.loan_id for r in read_loans(spark, odd).select("loan_id").collect()}
    first = {}
    for r in sorted(valid_loan_rows(lines).collect(), key=lambda r: (r.received_at, r.line_id)):
        first.setdefault(r.loan_id, r)
    expected, runs = [], {}
    for r in first.values():
        if r.loan_id in known or r.user_id is None:
            continue
        own = runs.setdefault(r.user_id, [[]])
        if own[-1] and r.received_at - own[-1][-1].received_at > datetime.timedelta(days=7):
            own.append([])
        own[-1].append(r)
    for user, own in runs.items():
        expected += [(user, b[0].received_at, b[-1].received_at, len(b), float(finite_sum(r.total_loan for r in b))) for b in own if len(b) > 1]
    assert expected and normalized(got.collect()) == normalized(expected)
