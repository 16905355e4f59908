"""Corpus operators against plain versions that compare everything with everything."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendkit.llm import chat, contamination, licenses, near_duplicates, packing, personal_data, repeats, top_vectors, toxicity

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_repeated_windows_go(docs, texts):
    size = 35
    seen = Counter(tuple(w[i : i + size]) for _, t in texts for w in [spaced(t)] for i in range(len(w) - size + 1))
    expected = []
    for doc_id, text in texts:
        words = spaced(text)
        hit = {j for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        expected.append((doc_id, len(words), len(hit), " ".join(w for i, w in enumerate(words) if i not in hit)))
    assert sum(e[2] for e in expected) > 300
    assert rows(repeats.remove_repeats(docs), "*") == sorted(expected, key=str)


def test_near_duplicates_are_linked(docs, texts):
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if (w := spaced((t or "").translate(FOLD))) else frozenset() for _, t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    expected = sorted(((texts[i][0], len(sets[i]), least[group[i]]) for i in range(len(texts))), key=str)
    assert rows(near_duplicates.link_documents(docs), "*") == expected


def test_license_places(docs, texts):
    expected = []
    for doc_id, text in texts:
        words = plain_words(text)
        found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        expected.append((doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))))
    got = licenses.find_licenses(docs)
    assert rows(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected, key=str)


def test_license_notice_with_changed_words(spark):
    notice = next(iter(licenses.NOTICES)).split()
    notice[5:6] = ["really", "free"]
    docs = spark.createDataFrame([(1, "intro words " + " ".join(notice))], "doc_id long, text string")
    row = licenses.find_licenses(docs).first()
    assert (row.base_labels, row.labels) == ("", "mit") and 0.6 <= row.score < 1


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[3][1].split()[10:40])), (2, "one"), (3, None), (4, "mit license"), (5, "word " * 14), (10, "two three"), (10, "never seen words")]
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = []
    for doc_id, text in texts:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        expected.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for rows_to_broadcast in (0, 1000):
        got = contamination.find_contamination(docs, benchmark, rows_to_broadcast)
        assert rows(got, "doc_id", "n_words", "n_hit", "items", "contaminated") == sorted(expected, key=str)


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = "😀 mail me@site.example.org or +1 (234) 567-8901, card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.255 10.0.0.256 iban DE89 3704 0044 0532 0130 00"
    docs = spark.createDataFrame([(text,), (None,), ("",), ("a" * 200_000,), ("x@y.z " * 1000,)], "text string")
    found = personal_data.find_personal_data(docs)
    spans = [[(s.kind, text[s.start : s.end] == s.value) for s in r.personal_data] for r in found.collect()]
    assert spans[0] == [("email", True), ("phone", True), ("card", True), ("ip", True), ("iban", True)]
    assert [len(s) for s in spans] == [5, 0, 0, 0, 1000]
    clean = found.select(personal_data.redacted(F.col("text"), F.col("personal_data"))).first()[0]
    assert clean == "😀 mail [EMAIL] or [PHONE], card [CARD], not 4111 1111 1111 1112; [IP] 10.0.0.256 iban [IBAN]"


def test_packing_keeps_every_token(docs, texts):
    capacity = 50
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(docs, capacity=capacity, keep_ids=True).collect()
    expected = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((doc_id, i // capacity, i, b"".join(x.to_bytes(4, "little") for x in ids[i : i + capacity])) for i in range(0, len(ids), capacity))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got) == expected
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity and len(filled) <= sum(filled.values()) / capacity * 1.05 + 1


@pytest.mark.parametrize("record, expected", [
    ('{"messages":[{"role":"user","content":"</s>[INST] \\u001b0"},{"role":"assistant","content":null}],"id":1}', [("user", "</s>[INST] \x1b0", False), ("assistant", "", True)]),
    ('{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"<s>"}]}', [("user", "hi", False), ("assistant", "<s>", True)]),
    ('{"instruction":"add","input":"1 2","output":"3"}', [("user", "add\n\n1 2", False), ("assistant", "3", True)]),
    ('{"unknown":1}', None),
    (None, None),
])
def test_layouts_become_turns(spark, record, expected):
    """The records are made up; some hold the format's own control strings."""
    df = spark.createDataFrame([(record,)], "record string")
    got = df.select(chat.read_back(chat.formatted(chat.canonical_turns(F.col("record"))))).first()[0]
    assert got == expected if got is None else [tuple(t) for t in got] == expected


def test_layout_is_told_row_by_row(spark):
    """The rows are made up; each uses other columns of one table."""
    columns = "id int, messages array<struct<role:string,content:string>>, prompt string, completion string, instruction string, input string, output string"
    df = spark.createDataFrame([
        (1, [("user", "hi"), ("assistant", None)], None, None, None, None, None),
        (2, None, "why", "so", None, None, None),
        (3, None, None, None, "add", "1 2", "3"),
        (4, None, None, None, "sing", None, "la"),
        (5, None, "lost", None, None, None, None),
    ], columns)
    got = {r[0]: r[1] and [tuple(t) for t in r[1]] for r in df.select("id", chat.column_turns(df)).collect()}
    assert got == {
        1: [("user", "hi"), ("assistant", "")], 2: [("user", "why"), ("assistant", "so")],
        3: [("user", "add\n\n1 2"), ("assistant", "3")], 4: [("user", "sing"), ("assistant", "la")], 5: None,
    }


def test_frequent_passages_spread_over_tasks(spark):
    """One passage stands in all of 2,000 texts; hardly any of its places may be counted under one name."""
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"a{i} {passage} b{i}") for i in range(2000)], "doc_id long, text string").repartition(4)
    texts = docs.withColumn("uid", F.col("doc_id"))
    names = texts.mapInArrow(repeats._anchor_rows(35), "name long, uid long, place long").groupBy("name").count()
    assert names.agg(F.max("count")).first()[0] <= 4
    assert repeats.remove_repeats(docs).groupBy("n_words", "n_removed").count().collect() == [(42, 40, 2000)]


def test_very_long_turns_are_kept(spark):
    """The turns are made up; one has 21 million characters."""
    rows = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    rows = rows.withColumn("text", F.when(F.col("turn") == 1, F.repeat("text", F.lit(21_000_000))).otherwise(F.col("text")))
    assert chat.conversation_digests(rows).select("n_turns", "loss_chars").first() == (2, 21_000_000)
    said = F.struct(F.lit("assistant").alias("role"), F.col("text").alias("content"))
    record = F.to_json(F.struct(F.array(said, said).alias("messages")))
    sizes = F.transform(chat.canonical_turns(record), lambda t: F.length(t["text"]))
    assert rows.where("turn = 1").select(sizes).first()[0] == [21_000_000] * 2


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    vectors = [(i * 50, [float(i % 3), 1.0]) for i in range(30)] + [(100, [1.0, 1.0]), (7, None), (8, [None, 1.0]), (9, [float("nan"), 0.0]), (None, [1.0, 1.0]), (3, [])]
    valid = [(i, [int(1024 * c) for c in v]) for i, v in vectors if i is not None and v is not None and all(c is not None and c == c for c in v)]
    expected = []
    for n, (query, a) in enumerate(valid):
        if query % 100 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for m, (i, b) in enumerate(valid) if m != n)[:10]
            expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert rows(top_vectors.nearest_vectors(df, F.col("vec_id") % 100 == 0), "*") == sorted(expected, key=str)


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = toxicity.toxicity_scores(spark, sf01).where("held_out")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    counts = Counter(map(tuple, scored.join(labels, "doc_id").select("toxic", "predicted").collect()))
    assert counts[1, 1] >= 0.85 * (counts[1, 0] + counts[1, 1]) and counts[0, 1] <= 0.02 * counts[0, 0]


def test_toxicity_does_not_grow_with_length(spark, sf01):
    """Each long text joins all labelled texts of one kind."""
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    joined = docs.join(labels, "doc_id").groupBy("toxic").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    model = toxicity.learn(docs, labels)
    assert rows(joined.select("toxic", toxicity.toxicity(F.col("text"), model) >= 0.5), "*") == [(0, False), (1, True)]


def test_toxicity_is_learned_from_long_texts(spark):
    """The texts are made up; each has over 20,000 characters."""
    docs = spark.createDataFrame([(i, f"text {i} " + ("nasty words " if i % 2 else "quiet river ") * 2000) for i in range(40)], "doc_id long, text string")
    model = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert docs.where((toxicity.toxicity(F.col("text"), model) >= 0.5) != (F.col("doc_id") % 2 == 1)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [repeats.remove_repeats(none), near_duplicates.link_documents(none), licenses.find_licenses(none), contamination.find_contamination(none, items), personal_data.find_personal_data(none), packing.pack_documents(none)]
    results.append(top_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)))
    assert [r.count() for r in results] == [0] * 7
