"""Streaming versions of the feed jobs.

The raw feed is read as a stream of parquet files of received lines, in
any order and any batching.  Lines are parsed inside the stream (all JVM
expressions); each micro-batch is then merged with ``foreachBatch``:

* :func:`merge_versions` keeps the current version of every loan in a
  *versions* table written next to the job's output, one folder per
  micro-batch holding the loans that batch changed.  A batch's loans are
  compared with their newest stored version: a newer delivery emits a
  retraction of the stored version (``sign = -1``) and the new version
  (``sign = +1``); an older delivery arriving late changes nothing.
  Counts built from the signed rows therefore move a loan between keys
  instead of counting it twice.
* Every output of batch ``n`` goes to a folder named ``batch_id=n`` and
  replaces whatever an earlier attempt of that batch left, and batch ``n``
  only ever reads the versions of batches before ``n``.  With the query
  checkpoint this gives exactly-once results across stops and restarts:
  a replayed batch recomputes and rewrites the same folders.

Every job runs the stream until the available files are processed
(``availableNow``) and returns the result as of that point, read from the
written batches.  Pointing a job at the same output folder again resumes
from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.columns import amount_bucket, arrival_day, file_date, finite, fold_case, month_index, tenure_years
from lendkit.schema import LOAN_COLUMN_NAMES, LOAN_LINES_SCHEMA, LOAN_SCHEMA
from lendkit.session import is_file, list_dir_names, new_output_dir, path_exists, table_path
from lendkit.sources.feed import latest_per_loan, parse_lines
from lendkit.sources.tables import read_loans

_VERSION_COLUMNS = [
    T.StructField("loan_id", T.LongType()),
    T.StructField("version_ts", T.LongType()),
    T.StructField("version_line", T.LongType()),
]


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: parquet files of ``line_id, file_name, received_at, line``.

    ``source`` is a folder that new files are dropped into, or one file.
    """
    reader = spark.readStream.schema(LOAN_LINES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(source)


def _versions_schema(payload_columns: list[str]) -> T.StructType:
    return T.StructType(_VERSION_COLUMNS + [LOAN_SCHEMA[c] for c in payload_columns if c != "loan_id"])


# Every this many micro-batches the versions are compacted into a snapshot.
COMPACT_EVERY = 20


def _snapshots(versions: str) -> str:
    return f"{versions}_snapshots"


def _latest_snapshot(spark: SparkSession, versions: str, before: int) -> int | None:
    """Batch id of the newest complete snapshot taken at or before batch ``before - 1``."""
    ids = []
    for name in list_dir_names(spark, _snapshots(versions)):
        if name.startswith("upto=") and path_exists(spark, f"{_snapshots(versions)}/{name}/_SUCCESS"):
            upto = int(name.split("=", 1)[1])
            if upto < before:
                ids.append(upto)
    return max(ids) if ids else None


def stored_versions(spark: SparkSession, versions: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Stored loan versions as of the end of batch ``before - 1`` (all batches when ``None``).

    Reads the newest snapshot and only the batch folders written after it.
    """
    limit = before if before is not None else 2**31 - 1
    snap = _latest_snapshot(spark, versions, limit)
    batches = _read_batches(spark, versions, schema).where(F.col("batch_id") < F.lit(limit)).drop("batch_id")
    if snap is None:
        return batches
    snapshot = spark.read.schema(schema).parquet(f"{_snapshots(versions)}/upto={snap}")
    recent = _read_batches(spark, versions, schema).where(
        (F.col("batch_id") > F.lit(snap)) & (F.col("batch_id") < F.lit(limit))
    ).drop("batch_id")
    return snapshot.unionByName(recent)


def _newest_per_loan(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("loan_id").orderBy(F.col("version_ts").desc(), F.col("version_line").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_versions(
    batch: DataFrame, batch_id: int, versions: str, payload_columns: list[str], compact_every: int = COMPACT_EVERY
) -> tuple[DataFrame, DataFrame]:
    """Merge one micro-batch of valid loan rows into the versions table.

    Writes the loans this batch changes to ``versions/batch_id=<id>`` and
    returns their signed changes: ``loan_id, sign, version_ts,
    version_line`` and the payload columns (of the retracted version for
    ``sign = -1``, of the new version for ``sign = +1``).  Also returns the
    persisted frame the changes are read from; the caller releases it.

    Every ``compact_every`` batches the newest version of every loan is
    written as a snapshot (``versions_snapshots/upto=<id>``), so later
    batches read that snapshot plus the few batches after it instead of
    the whole history.  A snapshot is keyed by batch id and overwritten on
    replay, so it is as exactly-once as the batch folders.
    """
    spark = batch.sparkSession
    payload = [c for c in payload_columns if c != "loan_id"]
    newest = latest_per_loan(batch.select("loan_id", "received_at", "line_id", *payload)).select(
        "loan_id",
        F.unix_micros("received_at").alias("version_ts"),
        F.col("line_id").alias("version_line"),
        *payload,
    )
    schema = _versions_schema(payload_columns)
    stored = stored_versions(spark, versions, schema, before=batch_id)
    touched = stored.join(newest.select("loan_id"), "loan_id", "left_semi")
    previous = _newest_per_loan(touched).select(
        "loan_id", *[F.col(c).alias(f"_old_{c}") for c in schema.names if c != "loan_id"]
    )
    joined = newest.join(previous, "loan_id", "left")
    is_newer = F.col("_old_version_ts").isNull() | (
        F.struct("version_ts", "version_line") > F.struct("_old_version_ts", "_old_version_line")
    )
    changed = joined.where(is_newer).persist(StorageLevel.MEMORY_AND_DISK)
    changed.select(*schema.names).write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        current = _newest_per_loan(stored_versions(spark, versions, schema, before=batch_id + 1))
        current.write.mode("overwrite").parquet(f"{_snapshots(versions)}/upto={batch_id}")
    added = changed.select("loan_id", F.lit(1).alias("sign"), "version_ts", "version_line", *payload)
    retracted = changed.where(F.col("_old_version_ts").isNotNull()).select(
        "loan_id",
        F.lit(-1).alias("sign"),
        F.col("_old_version_ts").alias("version_ts"),
        F.col("_old_version_line").alias("version_line"),
        *[F.col(f"_old_{c}").alias(c) for c in payload],
    )
    return added.unionByName(retracted), changed


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]):
    """foreachBatch function writing ``transform(batch)`` to ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written batches (``batch_id`` added); empty with the schema when nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _valid_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    parsed = parse_lines(read_feed_stream(spark, source, max_files))
    return parsed.where("valid").select("line_id", "received_at", *LOAN_COLUMN_NAMES)


def _merging_writer(
    out: str, payload_columns: list[str], emit: Callable[[DataFrame, int], None], compact_every: int = COMPACT_EVERY
):
    """foreachBatch function: merge the batch into the versions, then hand its changes to ``emit``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        changed = None
        try:
            changes, changed = merge_versions(rows, batch_id, f"{out}/versions", payload_columns, compact_every)
            emit(changes, batch_id)
        finally:
            if changed is not None:
                changed.unpersist()
            rows.unpersist()

    return write


def run_keyed_counts(
    spark: SparkSession,
    source: str,
    out: str,
    payload_columns: list[str],
    key: Callable[[], F.Column],
    key_type: T.DataType,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Keep net counts of current feed loans per key; returns ``key, count``.

    Each micro-batch writes its net change per key; the running count of a
    key is the sum of its changes, and keys whose count returns to 0 drop out.
    """

    def emit(changes: DataFrame, batch_id: int) -> None:
        deltas = changes.groupBy(key().alias("key")).agg(F.sum("sign").cast("bigint").alias("delta"))
        deltas.write.mode("overwrite").parquet(f"{out}/deltas/batch_id={batch_id}")

    stream = _valid_stream(spark, source, max_files)
    _run(stream.writeStream.foreachBatch(_merging_writer(out, payload_columns, emit, compact_every)), f"{out}/checkpoint")
    schema = T.StructType([T.StructField("key", key_type), T.StructField("delta", T.LongType())])
    deltas = _read_batches(spark, f"{out}/deltas", schema)
    return deltas.groupBy("key").agg(F.sum("delta").alias("count")).where(F.col("count") != 0)


def _source(data_dir: str) -> str:
    return table_path(data_dir, "loan_lines")


def stream_industry_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Running loan counts per lower-cased industry over the streamed feed."""
    out = output_dir or new_output_dir(spark, "stream_industry_counts")
    counts = run_keyed_counts(
        spark,
        source or _source(data_dir),
        out,
        payload_columns=["industry"],
        key=lambda: fold_case("industry"),
        key_type=T.StringType(),
        max_files=max_files,
        compact_every=compact_every,
    )
    return counts.select(F.col("key").alias("industry"), "count")


def stream_amount_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """The 1,000-wide amount histogram of current feed loans, kept up to date."""
    out = output_dir or new_output_dir(spark, "stream_amount_histogram")
    counts = run_keyed_counts(
        spark,
        source or _source(data_dir),
        out,
        payload_columns=["total_loan"],
        key=lambda: amount_bucket("total_loan"),
        key_type=T.LongType(),
        max_files=max_files,
        compact_every=compact_every,
    )
    return counts.where(F.col("key").isNotNull()).select(
        F.col("key").alias("lo"), (F.col("key") + F.lit(1000)).alias("hi"), "count"
    )


def stream_employer_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Each employer type's share of current feed loans, kept up to date."""
    out = output_dir or new_output_dir(spark, "stream_employer_share")
    counts = run_keyed_counts(
        spark,
        source or _source(data_dir),
        out,
        payload_columns=["employer_type"],
        key=lambda: F.col("employer_type"),
        key_type=T.StringType(),
        max_files=max_files,
        compact_every=compact_every,
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.col("key").alias("employer_type"), F.try_divide(F.col("count").cast("double"), total).alias("share"))


def stream_issuance_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Current feed loans per 30-day issue period; late loans keep their own month."""
    out = output_dir or new_output_dir(spark, "stream_issuance_by_month")
    counts = run_keyed_counts(
        spark,
        source or _source(data_dir),
        out,
        payload_columns=["issue_date"],
        key=lambda: month_index("issue_date"),
        key_type=T.IntegerType(),
        max_files=max_files,
        compact_every=compact_every,
    )
    return counts.select(F.col("key").alias("issue_month"), F.col("count").alias("loans"))


def stream_tenured_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    min_years: int = 5,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Rows of borrowers with tenure above ``min_years``, written as their loans arrive.

    A later delivery of a loan retracts the row written for the earlier one.
    """
    out = output_dir or new_output_dir(spark, "stream_tenured_borrowers")
    payload = ["user_id", "censor_status", "work_year"]

    def emit(changes: DataFrame, batch_id: int) -> None:
        rows = changes.select("loan_id", "sign", "user_id", "censor_status", tenure_years("work_year").alias("work_year"))
        rows.where(F.col("work_year") > min_years).write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")

    stream = _valid_stream(spark, source or _source(data_dir), max_files)
    _run(stream.writeStream.foreachBatch(_merging_writer(out, payload, emit, compact_every)), f"{out}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("loan_id", T.LongType()),
            T.StructField("sign", T.IntegerType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("censor_status", T.IntegerType()),
            T.StructField("work_year", T.IntegerType()),
        ]
    )
    rows = _read_batches(spark, f"{out}/rows", schema)
    net = rows.groupBy("loan_id", "user_id", "censor_status", "work_year").agg(F.sum("sign").alias("_n"))
    return net.where(F.col("_n") > 0).select("user_id", "censor_status", "work_year")


def stream_ingest_loan_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Continuously upsert each loan's latest delivery into the loan table; quarantine bad lines.

    One query reads the source, so a line is judged once and reaches either
    table in the same batch: ``quarantine`` takes the invalid lines with
    their reason, and ``versions`` the changed loans, one folder per batch
    each. Reading the loan table takes, per loan, the newest version
    (merge-on-read).
    """
    out = output_dir or new_output_dir(spark, "stream_ingest_loan_lines")
    payload = [c for c in LOAN_COLUMN_NAMES if c != "loan_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = lines.where(~F.col("valid")).select("line_id", "file_name", "received_at", "line", "reason")
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            loans = lines.where("valid").select("line_id", "received_at", *LOAN_COLUMN_NAMES)
            merge_versions(loans, batch_id, f"{out}/versions", payload, compact_every)[1].unpersist()
        finally:
            lines.unpersist()

    parsed = parse_lines(read_feed_stream(spark, source or _source(data_dir), max_files))
    _run(parsed.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return read_loan_table(spark, f"{out}/versions")


def read_loan_table(spark: SparkSession, versions: str) -> DataFrame:
    """The ingested loan table: per loan, its newest stored version."""
    payload = [c for c in LOAN_COLUMN_NAMES if c != "loan_id"]
    latest = _newest_per_loan(stored_versions(spark, versions, _versions_schema(payload)))
    return latest.select(
        *LOAN_COLUMN_NAMES,
        F.col("version_line").alias("line_id"),
        F.timestamp_micros("version_ts").alias("received_at"),
    )


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Per UTC arrival day: received, valid and late-named lines, as the feed streams in.

    A line is late-named when its file is named for a day at least two
    days before the day it arrived.  No watermark is set, so no line is
    ever dropped for lateness; the state is one row per day.
    """
    out = output_dir or new_output_dir(spark, "stream_daily_arrivals")
    parsed = parse_lines(read_feed_stream(spark, source or _source(data_dir), max_files))
    day = arrival_day()
    named = file_date()
    late = named.isNotNull() & (F.datediff(day, named) >= 2)
    counts = parsed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"), F.count_if(late).alias("late_named")
    )
    _run(
        counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/days", lambda b: b)),
        f"{out}/checkpoint",
    )
    schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("lines", T.LongType()),
            T.StructField("valid", T.LongType()),
            T.StructField("late_named", T.LongType()),
        ]
    )
    snaps = _read_batches(spark, f"{out}/days", schema)
    w = Window.partitionBy("day").orderBy(F.col("batch_id").desc())
    return snaps.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("day", "lines", "valid", "late_named")


#: Loans of one borrower at most this far apart belong to one burst.
BURST_GAP = 7 * 24 * 3600 * 1_000_000


def loan_bursts(loans: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Runs of two or more loans of one borrower, each at most ``gap`` microseconds after the one before.

    ``loans`` has ``user_id, received_at, total_loan``, one row per loan.  Time
    is cut into windows as long as the gap, so a borrower's loans within one
    window always belong together.  They are summed first; what is then put in
    order has a row per borrower and window, however many loans there are.
    """
    arrived = F.unix_micros("received_at")
    windows = loans.groupBy("user_id", F.floor(arrived / F.lit(gap)).alias("window")).agg(
        F.min(arrived).alias("first"),
        F.max(arrived).alias("last"),
        F.count(F.lit(1)).alias("loans"),
        F.sum(finite("total_loan")).alias("principal"),
    )
    in_order = Window.partitionBy("user_id").orderBy("window")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    runs = windows.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    return (
        runs.groupBy("user_id", "run")
        .agg(
            F.timestamp_micros(F.min("first")).alias("first_at"),
            F.timestamp_micros(F.max("last")).alias("last_at"),
            F.sum("loans").alias("loans"),
            F.coalesce(F.sum("principal"), F.lit(0.0)).alias("principal"),
        )
        .where("loans >= 2")
        .drop("run")
    )


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """Per loan, its delivery with the earliest arrival (ties: smaller ``line_id``)."""
    columns = ["received_at", "line_id", "user_id", "total_loan"]
    return rows.groupBy("loan_id").agg(F.min_by(F.struct(*columns), F.struct("received_at", "line_id")).alias("d")).select("loan_id", "d.*")


def current_bursts(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Bursts among the new loans that the stream writing to ``output_dir`` has stored so far.

    Can be read at any time, also while the stream runs: a burst shows from
    its second loan on and grows with each batch.
    """
    fields = [T.StructField(n, t) for n, t in (("loan_id", T.LongType()), ("received_at", T.TimestampType()), ("line_id", T.LongType()))]
    schema = T.StructType([*fields, LOAN_SCHEMA["user_id"], LOAN_SCHEMA["total_loan"]])
    first = _first_deliveries(_read_batches(spark, f"{output_dir}/deliveries", schema))
    known = read_loans(spark, data_dir).select("loan_id")
    return loan_bursts(first.join(known, "loan_id", "left_anti").where("user_id IS NOT NULL"))


def stream_loan_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Borrowers who take out several new loans within days, as the feed streams in.

    New loans are those missing from the loan book.  Each counts once, as it
    was first delivered.  Lines may arrive in any order: a late one can join two
    bursts.  Returns ``user_id, first_at, last_at, loans, principal``.
    """
    out = output_dir or new_output_dir(spark, "stream_loan_bursts")
    stream = _valid_stream(spark, source or _source(data_dir), max_files).select("loan_id", "received_at", "line_id", "user_id", "total_loan")
    _run(stream.writeStream.foreachBatch(_batch_writer(f"{out}/deliveries", _first_deliveries)), f"{out}/checkpoint")
    return current_bursts(spark, data_dir, out)
