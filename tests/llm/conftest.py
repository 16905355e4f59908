"""A small corpus of made-up texts with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, a long shared passage, one endless word, nulls and repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(30)]
    shared = " ".join(rng.choices(words, k=60))
    near = plain[0].split()
    near[7] = "changed"
    rows = list(enumerate([*plain, plain[1], " ".join(near), "x y " + shared, shared + " tail", "word " * 120, "word " * 50, "a" * 5000, "", " \n", "one", "one", "The MIT License, CC BY mit license"]))
    return [*rows, (100, None), (101, plain[2]), (101, plain[2]), (None, "one two three four five")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with extra columns whose names clash with results."""
    rows = [(i, t, 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, uid string").repartition(3)
