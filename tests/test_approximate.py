"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from comparing import data_root
from lendkit.plans import book_reports, scorecards


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loans AS SELECT * FROM read_parquet('{folder}/loans.parquet')")
    con.execute(f"CREATE VIEW scorecard_results AS SELECT * FROM read_parquet('{folder}/scorecard_results.parquet')")
    return con.execute(sql).fetchall()


def test_amount_quantiles_within_rank_error(spark, folder):
    values = sorted(v for (v,) in _duck(folder, "SELECT total_loan FROM (SELECT DISTINCT loan_id, total_loan FROM loans) WHERE total_loan IS NOT NULL AND NOT isnan(total_loan)"))
    n = len(values)
    rows = sorted(book_reports.approx_amount_quantiles(spark, folder).collect())
    assert [r["q"] for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    previous = -math.inf
    for r in rows:
        amount = r["amount"]
        assert amount >= previous
        previous = amount
        positions = [i + 1 for i, v in enumerate(values) if v == amount]
        assert positions, "amount must be a value of the data"
        best = min(abs(p - r["q"] * n) for p in positions)
        assert best <= 0.001 * n + 1


def test_distinct_borrowers_within_five_percent(spark, folder):
    exact = dict(_duck(folder, "SELECT lower(industry), count(DISTINCT user_id) FROM loans GROUP BY 1"))
    got = {r["industry"]: r["borrowers"] for r in book_reports.approx_distinct_borrowers_by_industry(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_binned_auc_within_one_hundredth(spark, folder):
    exact = {r["scorecard"]: r for r in scorecards.scorecard_auc(spark, folder).collect()}
    binned = {r["scorecard"]: r for r in scorecards.scorecard_auc_binned(spark, folder).collect()}
    assert set(exact) == set(binned)
    for k, r in exact.items():
        assert (r["positives"], r["negatives"]) == (binned[k]["positives"], binned[k]["negatives"])
        assert abs(r["auc"] - binned[k]["auc"]) <= 0.01
