"""Counting operators behind the loan reports.

Every operator here is one declarative aggregation: Spark adds the
map-side partial aggregate, so a hot key (one borrower or industry holding
a large share of rows) is collapsed inside each task before the shuffle.
Ranks and shares are computed over the aggregated rows, whose number is the
number of distinct keys, not the number of loans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import amount_band, amount_bucket, bucket_label, is_positive, safe_ratio


def count_by_key(df: DataFrame, key: Column | str, name: str = "key", count: str = "count") -> DataFrame:
    """Rows per key value; a null key is a group of its own."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count))


def rank_by_count(counts: DataFrame, key: str, count: str = "count", rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1 for the largest count, ties by key ascending, null key last.

    The window runs over the aggregated rows (one per key), which is small.
    """
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn(rank, F.row_number().over(w))


def add_share(counts: DataFrame, count: str = "count", share: str = "share") -> DataFrame:
    """Add each group's share of the total of ``count`` over all groups."""
    total = F.sum(F.col(count)).over(Window.partitionBy())
    return counts.withColumn(share, safe_ratio(F.col(count), total))


def category_share(df: DataFrame, key: Column | str, name: str = "key", share: str = "share") -> DataFrame:
    """Share of rows per key value, a fraction in (0, 1]; shares sum to 1."""
    counts = count_by_key(df, key, name, "_n")
    return add_share(counts, "_n", share).select(name, share)


def default_rates(df: DataFrame, keys: Sequence[Column | str], label: str = "is_default") -> DataFrame:
    """``loans, defaults, default_rate`` per key combination (nulls form groups)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(is_positive(label)).cast("bigint").alias("defaults"),
    ).withColumn("default_rate", safe_ratio("defaults", "loans"))


def amount_histogram(df: DataFrame, amount: str = "total_loan", width: int = 1000) -> DataFrame:
    """Unbounded histogram of the rounded amount: ``lo, hi, count``.

    Only buckets holding a row appear; null and NaN amounts are left out.
    """
    lo = amount_bucket(amount, width)
    return (
        df.select(lo.alias("lo"))
        .where(F.col("lo").isNotNull())
        .groupBy("lo")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("lo", (F.col("lo") + F.lit(width)).alias("hi"), "count")
    )


def band_frame(spark: SparkSession, lo: float = 0.0, width: float = 2000.0, n: int = 20) -> DataFrame:
    """The fixed list of bands: ``band`` 1..n and its ``lo-hi`` label."""
    bands = spark.range(1, n + 1).select(F.col("id").cast("int").alias("band"))
    band_lo = F.lit(lo) + (F.col("band") - 1) * F.lit(width)
    return bands.withColumn("label", bucket_label(band_lo, band_lo + F.lit(width), style="dash"))


def amount_bands(
    df: DataFrame, amount: str = "total_loan", lo: float = 0.0, width: float = 2000.0, n: int = 20,
    by: Sequence[str] = (), overflow: bool = False,
) -> DataFrame:
    """Counts per ``[lo, hi)`` band of the raw amount (bands with rows only).

    Amounts outside the bands, null and NaN are not counted.  With
    ``overflow=True`` amounts below the first band are counted as band 0
    and amounts at or above the last band's end as band ``n + 1``, so the
    rows the bands leave out can be seen.  With ``by``, the counts are per
    band and per value of those columns.
    """
    band = amount_band(amount, lo, width, n)
    if overflow:
        a = F.col(amount).cast("double")
        band = (
            F.when(a.isNull() | F.isnan(a), F.lit(None).cast("int"))
            .when(a < F.lit(lo), F.lit(0))
            .when(a >= F.lit(lo + width * n), F.lit(n + 1))
            .otherwise(band)
        )
    counts = (
        df.select(*by, band.alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy(*by, "band")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts


def row_count(df: DataFrame, column: str | None = None) -> DataFrame:
    """One row: ``rows`` (all rows) and, with ``column``, ``non_null`` (its non-null values)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if column is not None:
        aggs.append(F.count(F.col(column)).alias("non_null"))
    return df.agg(*aggs)


def fixed_domain_counts(df: DataFrame, key: str, domain: Sequence[str]) -> DataFrame:
    """Counts over a fixed list of values: ``position, label, count`` (absent values give 0).

    Values outside the list, and nulls, are ignored.
    """
    spark = df.sparkSession
    labels = spark.createDataFrame([(i + 1, v) for i, v in enumerate(domain)], "position int, label string")
    counts = df.where(F.col(key).isin(list(domain))).groupBy(F.col(key).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return labels.join(counts, "label", "left").select(
        "position", "label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def filter_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row: how many rows satisfy each named predicate (null fails it).

    All predicates are counted in a single pass over the data.
    """
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()])


def non_null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``column_name, position, rows, non_null`` from one pass.

    NaN and empty text count as present values.
    """
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(columns)
    ]
    return agg.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.position", F.col("_rows").alias("rows"), "e.non_null"
    )


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a numeric column: ``q, <value>``.

    Null and NaN values are ignored.  With the default accuracy the rank
    error is at most ``n / accuracy``; every returned value is present in the
    data.  With no values, each quantile is null.
    """
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    res = clean.agg(F.percentile_approx(value, list(qs), accuracy).alias("_v"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    pairs = F.transform(q_arr, lambda q, i: F.struct(q.alias("q"), F.element_at(F.col("_v"), i + 1).alias(value)))
    return res.select(F.explode(pairs).alias("p")).select("p.q", f"p.{value}")
