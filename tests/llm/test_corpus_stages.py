"""Stages of the corpus pipeline: what they keep, whatever else the documents carry."""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendkit.llm import near_duplicates
from lendkit.llm.archives import inflated

#: Columns that share their names with what stages compute.
CLASHING = {"n_words": 77, "contaminated": True, "kept_id": 5, "personal_data": "mine", "text_key": 1, "turn": 9, "document": "d", "n_chars": 3}


@pytest.fixture(scope="module")
def kept(spark):
    """What the stages before the last keep of some made-up documents, and the documents."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    passage = " ".join(spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.length("text").desc()).first().text.split()[:40])
    rng = random.Random(2)
    plain = [" ".join(rng.choices([f"river{i}" for i in range(300)], k=80)) for _ in range(4)]
    # Made-up texts; the address is invented.
    texts = {1: plain[0], 2: plain[0] + " end", 3: plain[1], 4: passage, 5: plain[2] + " write to someone@site.example", 6: None, 7: "", 8: " \n"}
    rows = [*texts.items(), (3, plain[1]), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(v) for c, v in CLASHING.items()})
    results = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(stage(spark, results[-1], folder))
    return texts, results


def test_stages_keep_clean_documents_and_all_columns(kept):
    texts, results = kept
    assert all(r.schema.names == results[0].schema.names for r in results)
    found = results[-1].collect()
    expected = {i: t for i, t in texts.items() if i not in (2, 4)} | {5: texts[5].replace("someone@site.example", "[EMAIL]")}
    assert Counter((r.doc_id, r.text) for r in found) == Counter([*expected.items(), (6, None)])
    for r in found:
        assert r.n_chars == (3 if r.text is None else len(r.text))
        assert all(r[c] == v for c, v in CLASHING.items() if c != "n_chars")


def test_stages_accept_empty_tables(spark, kept):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, kept[1][0].limit(0), folder).isEmpty()


@pytest.mark.parametrize("sets", [4096, 200])
def test_a_large_group_gives_fewer_links_than_members(spark, monkeypatch, sets):
    """Near copies of one made-up text, few of them similar enough to the same one."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", sets)
    tables = {}
    store = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda s, rows, name: tables.setdefault(name, []).append(store(s, rows, name)) or tables[name][-1])
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(1500):
        words = list(base)
        for at in rng.sample(range(120), 2):
            words[at] = f"x{rng.randrange(50)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingles = [frozenset(zip(*(t.split()[i:] for i in range(4)))) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            a, b = top(i), top(j)
            if a != b and 100 * len(shingles[i] & shingles[j]) >= 85 * len(shingles[i] | shingles[j]):
                root[max(a, b)] = min(a, b)
    got = {r.doc_id: r.component_id for r in near_duplicates.link_documents(docs).collect()}
    assert got == {i: top(i) for i in range(len(texts))}
    assert all(t.count() <= 8 * len(texts) for name in ("shingle_pairs", "shingle_links") for t in tables[name])


def test_an_archive_cut_short_is_an_error(tmp_path):
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    for size in (1, 5, len(whole) - 1, len(whole) + 4):
        path = tmp_path / f"{size}.gz"
        path.write_bytes((whole + whole)[:size])
        with path.open("rb") as source, pytest.raises(EOFError):
            list(inflated(source))
    path.write_bytes(whole + whole)
    with path.open("rb") as source:
        assert b"".join(inflated(source)).count(b"abc") == 2
