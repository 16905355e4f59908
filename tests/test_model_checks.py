"""Backtests, out-of-fold scores, tuning and drift, on the small folder of odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparing import normalized
from lendkit.functions.columns import issue_year, month_index, tenure_years
from lendkit.operators.features import FEATURE_SOURCE_COLUMNS, fold_assignment
from lendkit.operators.quantiles import exact_quantiles
from lendkit.plans import model_checks
from lendkit.plans.drift import feature_drift_report
from lendkit.schema import CATEGORICAL_COLUMNS
from lendkit.sources.feed import current_feed_loans
from lendkit.sources.tables import read_loan_lines, read_loans


def test_later_loans_never_reach_an_earlier_year(spark, odd, tmp_path):
    loans = read_loans(spark, odd).where(issue_year("issue_date").between(2013, 2016))
    changed = F.when(issue_year("issue_date") == 2016, 1 - F.col("is_default")).otherwise(F.col("is_default"))
    industry = F.when(issue_year("issue_date") == 2016, F.lit("never seen before")).otherwise(F.col("industry"))
    loans.write.parquet(str(tmp_path / "a" / "loans.parquet"))
    loans.withColumns({"is_default": changed, "industry": industry}).write.parquet(str(tmp_path / "b" / "loans.parquet"))
    first, second = ({r.test_year: r for r in model_checks.out_of_time_backtest(spark, str(tmp_path / x)).collect()} for x in "ab")
    assert set(first) == {2014, 2015, 2016}
    for year in (2014, 2015):
        assert first[year] == pytest.approx(second[year])
    assert first[2016].defaults + second[2016].defaults == first[2016].test_loans
    assert first[2016].train_loans == sum(loans.select("loan_id", "issue_date").distinct().where(issue_year("issue_date") < 2016).groupBy().count().first())


def test_years_without_both_outcomes_are_not_judged(spark, odd, tmp_path):
    loans = read_loans(spark, odd).where(issue_year("issue_date").isin(2013, 2014)).withColumn("is_default", F.lit(0))
    loans.write.parquet(str(tmp_path / "loans.parquet"))
    row = model_checks.out_of_time_backtest(spark, str(tmp_path)).first()
    assert (row.test_year, row.defaults, row.precision, row.recall, row.auc) == (2014, 0, None, None, None)


def test_no_loan_trains_the_model_that_scores_it(spark, odd, tmp_path, monkeypatch):
    trained: dict[int, set[int]] = {}
    fit, score = model_checks.fit_classifier, model_checks.score_with_all

    def spied_fit(name, train, **settings):
        model = fit(name, train, **settings)
        trained[id(model)] = {r.loan_id for r in train.select("loan_id").collect()}
        return model

    def spied_score(models, loans, *args):
        own = {r.loan_id for r in loans.select("loan_id").collect()}
        assert own and not own & trained[id(models[0][1])]
        return score(models, loans, *args)

    monkeypatch.setattr(model_checks, "fit_classifier", spied_fit)
    monkeypatch.setattr(model_checks, "score_with_all", spied_score)
    scores = model_checks.out_of_fold_scores(spark, odd, str(tmp_path))
    book = read_loans(spark, odd).select("loan_id").distinct().count()
    assert len(trained) == 3 and all(2 * len(ids) >= book for ids in trained.values())
    assert scores.count() == scores.select("loan_id").distinct().count() == book


def test_folds_survive_repartitioning(spark, odd):
    loans = read_loans(spark, odd).select("loan_id").distinct()
    folds = [normalized(loans.repartition(n).select("loan_id", fold_assignment()).collect()) for n in (1, 7)]
    assert folds[0] == folds[1] and {f for _, f in folds[0]} == {0, 1, 2}


def test_tuning_marks_the_best_setting(spark, odd):
    rows = model_checks.tune_default_model(spark, odd, strengths=(0.01, 0.1), mixings=(0.8,)).collect()
    best = max(rows, key=lambda r: r.cv_auc)
    assert [r.chosen for r in rows] == [r is best for r in rows]
    assert [r.test_auc is not None for r in rows] == [r.chosen for r in rows]


@pytest.mark.parametrize("ranges", [3, 200])
def test_quantiles_are_those_of_a_sorted_list(spark, ranges):
    columns = {"even": list(range(1000)), "ties": [1] * 900 + [2, 3] * 50, "few": [5, 1, 3], "one": [7], "signs": [(-1) ** i * i**3 / 7 for i in range(777)]}
    rows = [(c, float(v)) for c, values in columns.items() for v in values] + [("few", None), ("few", math.nan), ("none", None)]
    got = {r.column_name: r.edges for r in exact_quantiles(spark.createDataFrame(rows, "column_name string, value double"), 10, ranges).collect()}
    expected = {c: sorted({float(sorted(v)[math.ceil(k * len(v) / 10) - 1]) for k in range(1, 10)}) for c, v in columns.items()}
    assert got == expected


def test_quantiles_sort_no_rows_to_count_them(spark):
    values = spark.range(100).selectExpr("'one' AS column_name", "CAST(id % 7 AS DOUBLE) AS value")
    assert "SortAggregate" not in exact_quantiles(values)._jdf.queryExecution().executedPlan().toString()


def test_drift_matches_a_plain_computation(spark, odd):
    derived = {"work_year": tenure_years("work_year"), "issue_date": month_index("issue_date")}
    book = read_loans(spark, odd).select("loan_id", *FEATURE_SOURCE_COLUMNS).distinct().withColumns(derived).collect()
    feed = current_feed_loans(read_loan_lines(spark, odd)).withColumns(derived).collect()
    expected = {}
    for c in FEATURE_SOURCE_COLUMNS:
        sides = [[None if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for r in rows] for rows in (book, feed)]
        if c not in CATEGORICAL_COLUMNS:
            known = sorted(v for v in sides[0] if v is not None)
            edges = {known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)} if known else set()
            sides = [[None if v is None else sum(e < v for e in edges) for v in side] for side in sides]
        shares = [[(side.count(b) / len(side)) or 0.0001 for side in sides] for b in {*sides[0], *sides[1]}]
        expected[c] = sum((q - p) * math.log(q / p) for p, q in shares)
    got = {r.column_name: r.psi for r in feature_drift_report(spark, odd).collect()}
    assert got == pytest.approx(expected)
