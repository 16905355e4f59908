"""Single odd values in feed and book must neither stop a job nor change its rules. All values are made up."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from lendkit.functions.columns import amount_bucket
from lendkit.operators.features import fit_features
from lendkit.schema import LOAN_COLUMN_NAMES
from lendkit.sources.feed import parse_lines
from lendkit.sources.sinks import read_csv_sink, read_ranked_text, sink_csv, sink_ranked_text
from lendkit.sources.tables import read_loans


def feed_line(**fields: str) -> str:
    return ",".join(fields.get(c, "7" if c == "loan_id" else "") for c in LOAN_COLUMN_NAMES)


@pytest.mark.parametrize("commas", [10, 21_000])
def test_one_rule_for_short_and_long_lines(spark, commas):
    good = feed_line(employer_type='a"b', industry='"' + "," * commas + '"')
    lines = spark.createDataFrame([(good,), (good + "," * 30_000,)], "line string")
    rows = parse_lines(lines).select("valid", "employer_type", F.length("industry")).collect()
    assert [tuple(r) for r in rows] == [(True, 'a"b', commas), (False, None, None)]


def test_java_number_spellings_are_not_numbers(spark):
    lines = spark.createDataFrame([(feed_line(total_loan=v),) for v in ("12d", "0x1p3", "12.5", "1e3")], "line string")
    assert [r[0] for r in parse_lines(lines).select("total_loan").collect()] == [None, None, 12.5, 1000.0]


def test_amounts_beyond_a_bigint_have_no_bucket(spark):
    df = spark.createDataFrame([(1e30,), (float("inf"),), (-1e30,), (1500.0,)], "x double")
    assert [r[0] for r in df.select(amount_bucket("x")).collect()] == [None, None, None, 1000]


def test_text_reports_keep_every_character(spark, tmp_path):
    keys = ["a\rb", "a\u0085b", "a b", "a\nb", "a\\nb", "a\\\nb", "tab\tkey", "plain"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, count long")
    sink_ranked_text(df, str(tmp_path / "ranked"), "key", "count", ["count"])
    assert sorted(map(tuple, read_ranked_text(spark, str(tmp_path / "ranked")).collect())) == sorted(zip(keys, range(len(keys))))
    sink_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv_sink(spark, str(tmp_path / "csv"), df.schema).collect())) == sorted(zip(keys, range(len(keys))))


def test_empty_text_is_a_category(spark, sf0001):
    loans = read_loans(spark, sf0001)
    loans = loans.withColumn("industry", F.when(F.col("loan_id") % 7 == 0, "").otherwise(F.col("industry")))
    model = fit_features(loans)
    assert "" in model.labels["industry"]
    row = model.transform(loans.where("loan_id % 7 = 0")).select("industry_index", "raw_features").first()
    assert row[0] == model.labels["industry"].index("") and len(row[1]) == model.width


def test_local_session_without_checkpoint_folder(sf0001):
    code = (
        "import sys; from pyspark.sql import SparkSession; from lendkit.plans import feed_jobs, scorecards\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert feed_jobs.industry_ranking_report(s, sys.argv[1]).count() and scorecards.scorecard_auc(s, sys.argv[1]).count()\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", code, sf0001], check=True, env=env, timeout=300)
