"""Feed jobs checked against a plain-Python reading of the same lines.

The brute-force side parses every line with Python's csv module, types
the fields with int()/float(), and picks each loan's latest delivery with
ordinary dictionaries, so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import csv
import datetime
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from comparing import data_root, normalized
from lendkit.plans import feed_jobs
from lendkit.schema import LOAN_COLUMNS, LOAN_LINES_SCHEMA
from lendkit.sources.feed import parse_lines


def _typed(raw, dtype):
    if raw is None or raw == "":
        return None
    if isinstance(dtype, T.StringType):
        return raw
    try:
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            v = int(raw.strip())
            limit = 2**63 if isinstance(dtype, T.LongType) else 2**31
            return v if -limit <= v < limit else None
        return float(raw)
    except ValueError:
        return None


def python_parse(line: str):
    """Fields of a valid line as typed values, or None for an invalid line."""
    text = line[:-1] if line.endswith("\r") else line
    rows = list(csv.reader([text]))
    if len(rows) != 1 or len(rows[0]) != len(LOAN_COLUMNS):
        return None
    values = [_typed(raw, dtype) for raw, (_, dtype) in zip(rows[0], LOAN_COLUMNS)]
    if values[0] is None:
        return None
    return values


def feed_lines(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT line_id, file_name, received_at, line FROM read_parquet('{folder}/loan_lines.parquet')"
    ).fetchall()
    return [(lid, f, ts.astimezone(datetime.timezone.utc).replace(tzinfo=None), line) for lid, f, ts, line in rows]


def python_current(folder: str) -> dict[int, tuple]:
    """loan_id -> (received_at, line_id, values) of the latest valid delivery."""
    best: dict[int, tuple] = {}
    for lid, _, ts, line in feed_lines(folder):
        vals = python_parse(line)
        if vals is None:
            continue
        key = vals[0]
        if key not in best or (ts, lid) > best[key][:2]:
            best[key] = (ts, lid, vals)
    return best


NAMES = [n for n, _ in LOAN_COLUMNS]


def col(vals, name):
    return vals[NAMES.index(name)]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_parse_loan_lines_matches_python(spark, folder):
    got = feed_jobs.parse_loan_lines(spark, folder).collect()
    expected = []
    for lid, _, ts, line in feed_lines(folder):
        vals = python_parse(line)
        if vals is not None:
            expected.append((lid, ts, *vals))
    assert normalized(got) == normalized(expected)


def test_parser_edge_lines(spark):
    # Made-up lines for the test: quoting, a carriage return, wrong field
    # counts, a header, a comment, an empty line and very long garbage.
    good = ["7", "8", "100.5", "3", "12.5", "30.1", "A", "A1", "staff", "firm", '"Transport, Storage"',
            "2 years", "1", "2", "0", "2016-1-5", "Aug-2001", "1", "0", "2", "100", "3", "1.5", "0", "600",
            "650", "0", "0", "0", "0", "1.0", "2.0", "0", "0", "1", "0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "1"]
    line = ",".join(good)
    cases = [
        (1, line),
        (2, line + "\r"),
        (3, line.replace('"Transport, Storage"', '"say ""hi"""')),
        (4, line + ",extra"),
        (5, ",".join(good[:-1])),
        (6, ",".join(["loan_id"] + good[1:])),
        (7, "# trailer"),
        (8, ""),
        (9, "x," * 30000),
        (10, line.replace("12.5", "")),
        (11, line.replace(",3,12.5", ",3.5,12.5")),
    ]
    df = spark.createDataFrame(cases, "line_id long, line string")
    got = {r["line_id"]: r for r in parse_lines(df).collect()}
    assert got[1]["valid"] and got[1]["industry"] == "Transport, Storage"
    assert got[2]["valid"] and got[2]["is_default"] == 1
    assert got[3]["valid"] and got[3]["industry"] == 'say "hi"'
    for bad in (4, 5, 6, 7, 8, 9):
        assert not got[bad]["valid"], bad
    assert got[10]["valid"] and got[10]["interest"] is None
    assert got[11]["valid"] and got[11]["year_of_loan"] is None


def test_industry_ranking_report(spark, folder):
    cur = python_current(folder)
    counts = Counter(
        (col(v, "industry").lower() if col(v, "industry") is not None else None) for _, _, v in cur.values()
    )
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    expected = [(i + 1, k, n) for i, (k, n) in enumerate(order)]
    got = feed_jobs.industry_ranking_report(spark, folder)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == expected


def test_industry_ranking_report_writes_text_in_rank_order(spark, folder, tmp_path):
    out = str(tmp_path / "ranking")
    feed_jobs.industry_ranking_report(spark, folder, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = [ln.rstrip("\n") for p in parts for ln in open(os.path.join(out, p), encoding="utf-8")]
    counts = [int(ln.rsplit("\t", 1)[1]) for ln in lines]
    assert counts == sorted(counts, reverse=True)
    with pytest.raises(AnalysisException):
        feed_jobs.industry_ranking_report(spark, folder, out)


def test_amount_histogram_report(spark, folder, tmp_path):
    cur = python_current(folder)
    counts = Counter()
    for _, _, v in cur.values():
        amt = col(v, "total_loan")
        if amt is None or math.isnan(amt):
            continue
        lo = math.floor(round(amt) / 1000) * 1000
        counts[lo] += 1
    expected = [(lo, lo + 1000, n) for lo, n in counts.items()]
    out = str(tmp_path / "hist")
    got = feed_jobs.amount_histogram_report(spark, folder, out).collect()
    assert normalized(got) == normalized(expected)
    text = "".join(open(os.path.join(out, p)).read() for p in os.listdir(out) if p.startswith("part-"))
    assert all(ln.startswith("((") and ln.endswith(")") for ln in text.splitlines())


def test_employer_share_report(spark, folder, tmp_path):
    cur = python_current(folder)
    counts = Counter(col(v, "employer_type") for _, _, v in cur.values())
    total = sum(counts.values())
    expected = [(k, n / total) for k, n in counts.items()]
    out = str(tmp_path / "share")
    got = feed_jobs.employer_share_report(spark, folder, out).collect()
    assert normalized(got) == normalized(expected)
    with pytest.raises(AnalysisException):
        feed_jobs.employer_share_report(spark, folder, out)


def test_interest_payable_report(spark, folder):
    cur = python_current(folder)
    expected = []
    for _, _, v in cur.values():
        t, m, p = col(v, "year_of_loan"), col(v, "monthly_payment"), col(v, "total_loan")
        money = None if None in (t, m, p) else t * m * 12 - p
        expected.append((col(v, "user_id"), money))
    got = feed_jobs.interest_payable_report(spark, folder).collect()
    assert normalized(got) == normalized(expected)


def _tenure(text):
    if text is None or text == "" or text.startswith("<"):
        return 0
    tok = text.split(" ")[0]
    if tok == "10+":
        return 10
    try:
        return int(tok)
    except ValueError:
        return None


def test_tenured_borrowers_report(spark, folder):
    cur = python_current(folder)
    expected = []
    for _, _, v in cur.values():
        t = _tenure(col(v, "work_year"))
        if t is not None and t > 5:
            expected.append((col(v, "user_id"), col(v, "censor_status"), t))
    got = feed_jobs.tenured_borrowers_report(spark, folder).collect()
    assert normalized(got) == normalized(expected)


def test_ingest_loan_lines_and_resume(spark, folder, tmp_path):
    cur = python_current(folder)
    expected = [(*v, lid, ts) for ts, lid, v in cur.values()]
    out = str(tmp_path / "ingest")
    got = feed_jobs.ingest_loan_lines(spark, folder, out).collect()
    assert normalized(got) == normalized(expected)
    quarantined = feed_jobs.ingested_lines(spark, out).where("not valid").count()
    assert quarantined + sum(1 for _, _, _, ln in feed_lines(folder) if python_parse(ln) is not None) == len(feed_lines(folder))
    again = feed_jobs.ingest_loan_lines(spark, folder, out).collect()
    assert normalized(again) == normalized(expected)


def test_upsert_loan_book(spark, folder):
    cur = python_current(folder)
    book = {r["loan_id"]: tuple(r) for r in spark.read.parquet(f"{folder}/loans.parquet").collect()}
    expected = {k: (*v, "book") for k, v in book.items()}
    for k, (_, _, v) in cur.items():
        expected[k] = (*v, "feed")
    got = feed_jobs.upsert_loan_book(spark, folder).collect()
    assert normalized(got) == normalized(list(expected.values()))


def test_feed_corrections(spark, folder):
    cur = python_current(folder)
    book = {r["loan_id"]: tuple(r) for r in spark.read.parquet(f"{folder}/loans.parquet").collect()}

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b

    expected = []
    for k, (_, _, v) in cur.items():
        if k in book:
            for i, name in enumerate(NAMES[1:], start=1):
                if not same(book[k][i], v[i]):
                    expected.append((k, name))
    got = feed_jobs.feed_corrections(spark, folder).collect()
    assert normalized(got) == normalized(expected)


def test_feed_quality_by_file(spark, folder):
    lines = feed_lines(folder)
    per = defaultdict(lambda: [0, 0, 0, None, None])
    seen_first: dict[str, tuple] = {}
    valid_lines = []
    for lid, f, ts, line in lines:
        p = per[f]
        p[0] += 1
        p[3] = ts if p[3] is None or ts < p[3] else p[3]
        p[4] = ts if p[4] is None or ts > p[4] else p[4]
        if python_parse(line) is not None:
            p[1] += 1
            text = line[:-1] if line.endswith("\r") else line
            valid_lines.append((text, ts, lid, f))
            if text not in seen_first or (ts, lid) < seen_first[text]:
                seen_first[text] = (ts, lid)
    for text, ts, lid, f in valid_lines:
        if (ts, lid) != seen_first[text]:
            per[f][2] += 1
    expected = [(f, p[0], p[1], p[0] - p[1], p[2], p[3], p[4]) for f, p in per.items()]
    got = feed_jobs.feed_quality_by_file(spark, folder).collect()
    assert normalized(got) == normalized(expected)


def test_ingest_resumes_after_a_stop_mid_write(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = feed_jobs.ingest_loan_lines(spark, odd, out)
    expected, stored = normalized(first.collect()), feed_jobs.ingested_lines(spark, out).count()
    # Leave the loan table as a stopped run would: no commit marker and a
    # stray half-written part file.
    loans_dir = f"{out}/loans/run=1"
    os.remove(os.path.join(loans_dir, "_SUCCESS"))
    with open(os.path.join(loans_dir, "part-99999-stopped.parquet"), "wb") as fh:
        fh.write(b"PAR1 not a finished file")
    again = feed_jobs.ingest_loan_lines(spark, odd, out)
    assert normalized(again.collect()) == expected
    assert feed_jobs.ingested_lines(spark, out).count() == stored


@pytest.mark.parametrize("stopped", ["lines", "loans", None])
def test_ingest_takes_in_lines_that_arrive_between_calls(spark, tmp_path, stopped):
    def line(loan: int, industry: str) -> str:
        return ",".join([str(loan), *(industry if name == "industry" else "" for name, _ in LOAN_COLUMNS[1:])])

    def deliver(part: int, *texts: str) -> None:
        # Lines made up for the test.
        at = datetime.datetime(2020, 1, part)
        rows = [(10 * part + i, "orig_20200101_b1.csv", at, t) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, LOAN_LINES_SCHEMA).write.mode("append").parquet(str(tmp_path / "loan_lines.parquet"))

    out = str(tmp_path / "ingest")
    deliver(1, line(1, "old"), line(2, "kept"), "broken")
    feed_jobs.ingest_loan_lines(spark, str(tmp_path), out)
    if stopped:
        os.remove(f"{out}/{stopped}/run=1/_SUCCESS")
    deliver(2, line(1, "new"), line(3, "late"), "broken again")
    for _ in range(2):
        loans = feed_jobs.ingest_loan_lines(spark, str(tmp_path), out)
        assert sorted((r.loan_id, r.industry, r.line_id) for r in loans.collect()) == [(1, "new", 20), (2, "kept", 11), (3, "late", 21)]
        judged = feed_jobs.ingested_lines(spark, out)
        assert sorted(r.line_id for r in judged.where("valid").collect()) == [10, 11, 20, 21]
        assert sorted((r.line_id, r.line) for r in judged.where("not valid").collect()) == [(12, "broken"), (22, "broken again")]
