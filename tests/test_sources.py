"""Readers and writers: exact round trips, positional splits and SQL views."""

from __future__ import annotations

import os

import pytest
from lendkit.operators.aggregates import amount_bands, row_count
from lendkit.sources.views import sql_view


def test_sql_view_answers_sql(spark, sf0001):
    loans = spark.read.parquet(os.path.join(sf0001, "loans.parquet"))
    got = sql_view(loans, "SELECT count(DISTINCT loan_id) AS n FROM loan").collect()[0]["n"]
    assert got == loans.select("loan_id").distinct().count()


def test_row_count_and_overflow_bands(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (1999.0,), (40000.0,), (None,), (float("nan"),)], "x double")
    assert tuple(row_count(df, "x").collect()[0]) == (6, 5)
    plain = {r["band"]: r["count"] for r in amount_bands(df, "x").collect()}
    assert plain == {1: 2}
    over = {r["band"]: r["count"] for r in amount_bands(df, "x", overflow=True).collect()}
    assert over == {0: 1, 1: 2, 21: 1}
