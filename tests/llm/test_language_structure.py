"""Spelling variants, common openings and text quality against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lendkit.llm import prefix_trees, quality, spellings
from lendkit.sources.tables import read_table

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_document_words(spark, docs, texts):
    odd = [(500, "Éclair éclair ÉCLAIR a×b÷c x€y ñandú日本word Straße ÿ"), (501, "¿notĀthis")]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    expected = Counter()
    for doc_id, text in [*texts, *odd]:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[doc_id, word.translate(FOLD)] += 1
    got = Counter()
    for r in spellings.document_words(df).collect():
        got[r.doc_id, r.word] += r.n
    assert got == expected


@pytest.mark.parametrize("tile", [4, 4096])
def test_near_words(spark, tile):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(250)}
    long = "".join(rng.choices("abcdef", k=60))
    words |= {long, long[:50] + long[51:], "z" + long, long[:-1] + "z", "q" * 5000, "q" * 4999, "q" * 4998}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    expected = sorted((x, y) for a, b in combinations(words, 2) if one_edit(a, b) for x, y in ((a, b), (b, a)))
    assert sorted((r.word, r.near) for r in spellings.near_words(df, tile).collect()) == expected


def test_forms_follow_the_commonest_spelling(spark):
    counts = {"colour": 100, "color": 40, "colours": 30, "colourss": 4, "colr": 900, "honest": 3, "honesd": 6, "honesa": 6, "alone": 5, "rare": 1, "rarely": 2}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 5)]
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spellings.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "colour": (None, "colour", 2, None),
        "color": ("colour", "colour", 1, 100),
        "colours": ("colour", "colour", 2, 100),
        "colourss": ("colours", "colour", 1, 30),
        "honest": ("honesa", "honesa", 2, 6),
        "honesd": (None, "honesd", 2, None),
        "honesa": (None, "honesa", 2, None),
        "alone": (None, "alone", 0, None),
    }
    assert spellings.spelling_forms(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_openings_of_deep_conversations(spark):
    rng = random.Random(8)
    talks: dict[int, list[tuple]] = {i: [] for i in range(3)}
    for i in range(3, 120):
        base = rng.choice(list(talks.values()))
        talks[i] = base[: rng.randint(0, len(base))] + [(rng.choice(["user", None]), rng.choice(["yes", "no  way", "", None])) for _ in range(rng.randint(0, 25))]
    members = defaultdict(list)
    plain = {i: [(role or "", text or "") for role, text in turns] for i, turns in talks.items()}
    for i, turns in plain.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    leaves, saved, children = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
            children[node[:-1]] += 1
    digest = lambda node: hashlib.sha256(",".join(str(i) for i in sorted(members[node]) if len(plain[i]) == len(node)).encode()).hexdigest()
    expected = [
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node], digest(node))
        for node, m in members.items()
    ]
    assert max(map(len, members)) > 40
    turns = spark.createDataFrame([(i, d, *turn, 0) for i, t in talks.items() for d, turn in enumerate(t, 1)], "conv_id long, depth int, role string, text string, words int")
    ids = spark.createDataFrame([(i,) for i in [*talks, 5]], "conv_id long")
    got = prefix_trees.shared_openings(turns, ids)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == sorted(expected, key=str)
    assert prefix_trees.shared_openings(turns.limit(0), ids.limit(0)).isEmpty()


def test_quality_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.quality_scores(spark, data).join(read_table(spark, data, "labels"), "doc_id").where("held_out")
    right = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] >= 0.99 and right[0] >= 0.95


def test_quality_of_odd_texts(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i) for i in range(20)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, n int")
    model = quality.learn(docs, labels)
    scores = [r.score for r in docs.select(quality.quality(F.col("text"), model).alias("score")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    for some, score in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 1.0)):
        constant = quality.learn(docs, some)
        assert constant.rules == () and docs.select(quality.quality(F.col("text"), constant).alias("s")).first().s == pytest.approx(score)


def test_rules_are_the_paths_of_a_tree():
    tree = "Model\n  If (feature 2 <= 0.5)\n   If (feature 0 <= 1.5E-4)\n    Predict: 0.0\n   Else (feature 0 > 1.5E-4)\n    Predict: 1.0\n  Else (feature 2 > 0.5)\n   Predict: 1.0\n"
    low, high = (2, False, 0.5), (2, True, 0.5)
    assert quality.tree_rules(tree) == [(low,), (low, (0, False, 1.5e-4)), (low, (0, True, 1.5e-4)), (high,)]
