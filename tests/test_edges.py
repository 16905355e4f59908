"""Edge inputs built here: empty feeds, unjudgeable scorecards, ragged vectors."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendkit.operators.vectors import distances_to_probe
from lendkit.plans import feed_jobs, scorecards


def test_distance_is_null_for_null_elements_and_fails_on_ragged_vectors(spark):
    ok = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0]), (3, [1.0, None]), (4, None)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["distance"] for r in distances_to_probe(ok).collect()}
    assert got == {1: 0.0, 2: 5.0, 3: None, 4: None}
    ragged = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception):
        distances_to_probe(ragged).collect()


def _write_feed(folder: str, lines: list[str]):
    os.makedirs(folder, exist_ok=True)
    start = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    table = pa.table(
        {
            "line_id": pa.array(range(1, len(lines) + 1), pa.int64()),
            "file_name": pa.array(["orig_20200101_b0.csv"] * len(lines)),
            "received_at": pa.array([start + datetime.timedelta(minutes=i) for i in range(len(lines))], pa.timestamp("us", tz="UTC")),
            "line": pa.array(lines, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "loan_lines.parquet"))


def test_feed_without_valid_lines_gives_empty_reports(spark, tmp_path):
    # Made-up junk lines for the test: a header, a comment and an empty line.
    folder = str(tmp_path / "feed")
    _write_feed(folder, ["loan_id,user_id", "# end of file", ""])
    assert feed_jobs.employer_share_report(spark, folder).count() == 0
    assert feed_jobs.industry_ranking_report(spark, folder).count() == 0
    assert feed_jobs.amount_histogram_report(spark, folder).count() == 0
    quality = feed_jobs.feed_quality_by_file(spark, folder).collect()
    assert [(r["lines"], r["valid"], r["invalid"], r["redelivered"]) for r in quality] == [(3, 0, 3, 0)]


def test_scorecard_without_eligible_rows_counts_zero(spark, tmp_path):
    folder = str(tmp_path / "scores")
    os.makedirs(folder)
    at = datetime.datetime(2020, 5, 1, tzinfo=datetime.timezone.utc)
    table = pa.table(
        {
            "score_id": pa.array([1, 2, 2], pa.int64()),
            "loan_id": pa.array([10, 11, 11], pa.int64()),
            "scorecard": pa.array(["pending_card", "pending_card", "pending_card"]),
            "score": pa.array([0.4, None, None], pa.float64()),
            "decision": pa.array([1, None, None], pa.int32()),
            "defaulted": pa.array([None, 1, 1], pa.int32()),
            "scored_at": pa.array([at, at, at], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, "scorecard_results.parquet"))
    cm = scorecards.scorecard_confusion(spark, folder).collect()
    assert [(r["scorecard"], r["tp"], r["fp"], r["fn"], r["tn"]) for r in cm] == [("pending_card", 0, 0, 0, 0)]
    metrics = scorecards.scorecard_metrics(spark, folder).collect()[0]
    assert metrics["rows"] == 0 and metrics["precision"] is None and metrics["accuracy"] is None
    auc = [tuple(r) for r in scorecards.scorecard_auc(spark, folder).collect()]
    assert auc == [("pending_card", 0, 0, None)]
    binned = [tuple(r) for r in scorecards.scorecard_auc_binned(spark, folder).collect()]
    assert binned == [("pending_card", 0, 0, None)]
