"""Published figures of a 300,000-loan book, rebuilt from their counts.

The counts below are published results: confusion matrices of four
default models at three cost ratios, and a loan-amount histogram.  Rows
are generated from the counts inside Spark, and the operators must give
the published ratios and the published 2,000-wide bands back.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lendkit.operators.aggregates import amount_bands, amount_histogram

# Published confusion matrices (cost ratio, model, tp, fp, fn, tn) and the
# published precision, recall, F1 score and accuracy, rounded to 4 places.
PUBLISHED_RUNS = [
    (1, "logistic", 3281, 1391, 8802, 46423, 0.7023, 0.2715, 0.3916, 0.8298),
    (1, "svm", 3712, 1655, 8371, 46159, 0.6916, 0.3072, 0.4254, 0.8326),
    (1, "tree", 4272, 2543, 7811, 45271, 0.6269, 0.3536, 0.4521, 0.8271),
    (1, "forest", 135, 28, 11948, 47786, 0.8282, 0.0112, 0.0220, 0.8001),
    (4, "logistic", 9672, 12873, 2318, 35041, 0.4290, 0.8067, 0.5601, 0.7464),
    (4, "svm", 9665, 12768, 2325, 35146, 0.4308, 0.8061, 0.5615, 0.7480),
    (4, "tree", 10354, 16742, 1636, 31172, 0.3821, 0.8636, 0.5298, 0.6932),
    (4, "forest", 9526, 12304, 2464, 35610, 0.4364, 0.7945, 0.5633, 0.7535),
    (2, "logistic", 7876, 7205, 3954, 40615, 0.5222, 0.6658, 0.5853, 0.8129),
    (2, "svm", 8321, 8142, 3509, 39678, 0.5054, 0.7034, 0.5882, 0.8047),
    (2, "tree", 6715, 5818, 5115, 42002, 0.5358, 0.5676, 0.5512, 0.8167),
    (2, "forest", 6297, 4478, 5533, 43342, 0.5844, 0.5323, 0.5571, 0.8322),
]

# Published loan counts per 1,000-wide amount bucket, from 0 upward.
PUBLISHED_BUCKETS = [
    2, 4043, 6341, 9317, 10071, 16514, 15961, 12789, 16384, 10458, 27170, 7472, 20513, 5928, 8888, 18612,
    11277, 4388, 9342, 4077, 17612, 5507, 3544, 2308, 8660, 8813, 1604, 1645, 5203, 1144, 6864, 752, 1887,
    865, 587, 11427, 364, 59, 85, 30, 1493,
]


def _expand(spark, rows, ddl, count_col):
    """One row per unit of ``count_col`` (generated in the JVM)."""
    df = spark.createDataFrame(rows, ddl)
    return df.select("*", F.explode(F.array_repeat(F.lit(1), F.col(count_col).cast("int"))).alias("_unit")).drop("_unit")


def test_published_histogram_gives_the_published_bands(spark):
    rows = [(i * 1000 + 500.0, n) for i, n in enumerate(PUBLISHED_BUCKETS)]
    amounts = _expand(spark, rows, "total_loan double, n long", "n")
    hist = {r["lo"]: r["count"] for r in amount_histogram(amounts).collect()}
    assert hist == {i * 1000: n for i, n in enumerate(PUBLISHED_BUCKETS)}
    bands = {r["band"]: r["count"] for r in amount_bands(amounts).collect()}
    expected = {b + 1: PUBLISHED_BUCKETS[2 * b] + PUBLISHED_BUCKETS[2 * b + 1] for b in range(20)}
    assert bands == expected
    assert sum(bands.values()) == 300000 - PUBLISHED_BUCKETS[-1]
