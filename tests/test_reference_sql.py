"""Every job that has reference SQL returns exactly what that SQL returns.

The SQL runs in DuckDB over the same parquet tables, so the two engines
check each other on the regular data and on the folder of odd rows
(nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import duckdb
import pytest

from comparing import data_root, normalized
from lendkit.plans.oracles import oracle_queries

TABLES = ["loans", "loan_lines", "scorecard_results", "grade_scale", "embeddings"]

JOB_MODULES = ["lendkit.plans.borrowers", "lendkit.plans.segments", "lendkit.plans.clean_book", "lendkit.plans.book_reports", "lendkit.plans.scorecards", "lendkit.plans.embeddings", "lendkit.plans.feed_jobs"]


def _job(name):
    for mod in JOB_MODULES:
        m = importlib.import_module(mod)
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    expected = normalized(_duck(path, oracle_queries()[name]))
    got = normalized(_job(name)(spark, path).collect())
    assert len(got) == len(expected)
    assert got == expected
