"""Feature preparation, the split and the default models.

Quality bounds are checked at the scale where they are meant to hold
(sf0.1 has 80,000 loans); structure is checked on the odd rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import normalized
from lendkit.operators.features import FEATURE_SOURCE_COLUMNS, feature_moments, fit_features, split_assignment
from lendkit.operators.dedup import unique_loans
from lendkit.plans import book_reports
from lendkit.schema import ONE_HOT_COLUMNS
from lendkit.sources.tables import read_loans


def test_feature_width_and_moments(spark, odd):
    loans = unique_loans(read_loans(spark, odd), FEATURE_SOURCE_COLUMNS + ["is_default"])
    model = fit_features(loans)
    distinct = {c: loans.select(F.coalesce(c, F.lit("-1"))).distinct().count() for c in ONE_HOT_COLUMNS}
    assert model.width == 35 + sum(distinct.values())
    moments = {r["slot"]: r for r in feature_moments(model, loans).collect()}
    assert len(moments) == model.width
    raw = np.array([r["raw_features"].toArray() for r in model.transform(loans).select("raw_features").collect()])
    assert np.allclose([moments[i]["mean"] for i in range(model.width)], raw.mean(axis=0))
    assert np.allclose([moments[i]["stddev"] for i in range(model.width)], raw.std(axis=0, ddof=1))
    # total_loan is slot 0: null and NaN become -1 after parsing.
    amounts = [r[0] for r in loans.select("total_loan").collect()]
    filled = [(-1.0 if a is None or math.isnan(a) else a) for a in amounts]
    assert math.isclose(moments[0]["mean"], sum(filled) / len(filled))


def test_category_indexes_feed_the_model(spark, odd):
    loans = unique_loans(read_loans(spark, odd), FEATURE_SOURCE_COLUMNS + ["is_default"])
    model = fit_features(loans)
    maps = book_reports.category_index_maps(spark, odd).collect()
    for r in maps:
        assert model.labels[r["column_name"]][r["index"]] == r["value"]


def test_split_is_stable_under_repartitioning(spark, sf01):
    loans = unique_loans(read_loans(spark, sf01), ["is_default"])
    a = loans.select("loan_id", split_assignment().alias("s"))
    b = loans.repartition(37).select("loan_id", split_assignment().alias("s"))
    assert normalized(a.collect()) == normalized(b.collect())
    stats = loans.withColumn("s", split_assignment()).groupBy("s").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("is_default") == 1, 1.0).otherwise(0.0)).alias("rate")
    ).collect()
    by = {r["s"]: r for r in stats}
    total = sum(r["n"] for r in stats)
    assert abs(by["train"]["n"] / total - 0.8) <= 0.01
    assert abs(by["train"]["rate"] - by["test"]["rate"]) <= 0.02
