"""Streaming jobs end where the batch jobs are, whatever the arrival order.

The feed is cut into several parquet files in shuffled row order and
streamed one file per micro-batch.  A second run stops after part of the
files, then resumes from its checkpoint once the rest have arrived.  Both
must give exactly the batch result.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from comparing import data_root, normalized
from lendkit.plans import feed_jobs
from lendkit.streaming import feed_streams


def _split_feed(folder: str, dest: str, parts: int, seed: int = 7) -> list[str]:
    table = pq.read_table(os.path.join(folder, "loan_lines.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(dest, exist_ok=True)
    files = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


STREAMS = {
    "stream_industry_counts": lambda s, d: feed_jobs.industry_ranking_rows(
        feed_jobs.read_loan_lines(s, d)
    ).select("industry", "count"),
    "stream_amount_histogram": feed_jobs.amount_histogram_report,
    "stream_employer_share": feed_jobs.employer_share_report,
    "stream_tenured_borrowers": feed_jobs.tenured_borrowers_report,
    "stream_ingest_loan_lines": feed_jobs.ingest_loan_lines,
}


@pytest.fixture(scope="module")
def odd_parts(tmp_path_factory):
    src = str(tmp_path_factory.mktemp("feed_parts"))
    _split_feed(os.path.join(data_root(), "odd"), src, parts=5)
    return src


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_equals_batch(spark, odd_parts, name, tmp_path):
    folder = os.path.join(data_root(), "odd")
    expected = normalized(STREAMS[name](spark, folder).collect())
    job = getattr(feed_streams, name)
    got = normalized(job(spark, folder, output_dir=str(tmp_path / "out"), max_files=1, source=odd_parts).collect())
    assert got == expected


def test_stream_issuance_by_month_equals_batch(spark, odd_parts, tmp_path):
    from pyspark.sql import functions as F

    from lendkit.functions.columns import month_index
    from lendkit.sources.feed import current_feed_loans

    folder = os.path.join(data_root(), "odd")
    cur = current_feed_loans(feed_jobs.read_loan_lines(spark, folder), ["issue_date"])
    expected = normalized(cur.groupBy(month_index("issue_date").alias("m")).agg(F.count(F.lit(1))).collect())
    got = feed_streams.stream_issuance_by_month(spark, folder, output_dir=str(tmp_path / "o"), max_files=2, source=odd_parts)
    assert normalized(got.collect()) == expected


def test_stream_daily_arrivals_counts_every_line(spark, odd_parts, tmp_path):
    folder = os.path.join(data_root(), "odd")
    got = feed_streams.stream_daily_arrivals(spark, folder, output_dir=str(tmp_path / "o"), max_files=1, source=odd_parts)
    rows = got.collect()
    total_lines = spark.read.parquet(os.path.join(folder, "loan_lines.parquet")).count()
    valid = feed_jobs.parse_loan_lines(spark, folder).count()
    assert sum(r["lines"] for r in rows) == total_lines
    assert sum(r["valid"] for r in rows) == valid
    assert len({r["day"] for r in rows}) == len(rows)
    # Brute force: a file named for a day at least two days before arrival.
    import datetime
    import re

    late = {}
    for r in spark.read.parquet(os.path.join(folder, "loan_lines.parquet")).collect():
        day = datetime.datetime.fromtimestamp(r["received_at"].replace(tzinfo=datetime.timezone.utc).timestamp(), datetime.timezone.utc).date()
        m = re.match(r"^orig_([0-9]{8})_", r["file_name"])
        named = None
        if m:
            try:
                named = datetime.datetime.strptime(m.group(1), "%Y%m%d").date()
            except ValueError:
                named = None
        late[day] = late.get(day, 0) + (1 if named is not None and (day - named).days >= 2 else 0)
    assert {r["day"]: r["late_named"] for r in rows} == late


@pytest.mark.parametrize("name", ["stream_industry_counts", "stream_ingest_loan_lines", "stream_tenured_borrowers"])
def test_stream_with_frequent_compaction_equals_batch(spark, name, tmp_path):
    folder = os.path.join(data_root(), "odd")
    parts = str(tmp_path / "parts")
    _split_feed(folder, parts, parts=7, seed=3)
    job = getattr(feed_streams, name)
    got = job(spark, folder, output_dir=str(tmp_path / "out"), max_files=1, source=parts, compact_every=2)
    assert normalized(got.collect()) == normalized(STREAMS[name](spark, folder).collect())
    snapshots = os.listdir(str(tmp_path / "out" / "versions_snapshots"))
    assert any(s.startswith("upto=") for s in snapshots)


def test_stream_resumes_without_loss_or_double_count(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    staging = str(tmp_path / "staging")
    files = _split_feed(folder, staging, parts=6, seed=11)
    live = str(tmp_path / "live")
    os.makedirs(live)
    for f in files[:3]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    out = str(tmp_path / "out")
    feed_streams.stream_industry_counts(spark, folder, output_dir=out, max_files=1, source=live).collect()
    for f in files[3:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    got = feed_streams.stream_industry_counts(spark, folder, output_dir=out, max_files=2, source=live)
    expected = STREAMS["stream_industry_counts"](spark, folder)
    assert normalized(got.collect()) == normalized(expected.collect())
