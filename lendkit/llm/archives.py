"""Web archives: written from pages, made seekable record by record, and read back.

Archives are often compressed as one gzip stream for the whole file, which can
only be read from the start. ``normalise`` inflates such a stream once, writes
each record as a gzip member of its own, and puts an index of offsets beside
the archive. Tasks hold one record at a time and give a file its name only when
it is complete, so a repeated task replaces its own work.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 18
GZIP = 31


def _open_fs(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _headers(lines: list[tuple[str, str]], first: str) -> bytes:
    return (first + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n").encode()


def _name(page_id: int | None, row: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def page_record(page_id: int | None, row: int, url: str | None, payload: bytes, response: tuple[int | None, int], date: str) -> bytes:
    """A response record, or a revisit record when ``response`` names another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = response != (page_id, row)
    http = _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(page_id, row)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if revisit:
        fields += [("WARC-Refers-To", _name(*response)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return _headers(fields, "WARC/1.1") + block + b"\r\n\r\n"


def read_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an uncompressed archive stream into whole records."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = next(int(x.split(b":", 1)[1]) for x in bytes(held[:end]).split(b"\r\n") if x.lower().startswith(b"content-length:"))
                need = end + 4 + size + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends inside a record")


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The text of a gzip file of one or many members, in pieces; a file cut short raises ``EOFError``."""
    stream, complete = zlib.decompressobj(GZIP), True
    while data := source.read(CHUNK):
        while data:
            complete = False
            piece = stream.decompress(data, CHUNK)
            if piece:
                yield piece
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream, complete = stream.unused_data, zlib.decompressobj(GZIP), True
    if not complete:
        raise EOFError("the gzip stream ends before its last member does")


def _written(folder: str, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = _open_fs(folder)
        system.create_dir(root)
        path = f"{root}/pages-{task.partitionId():05d}.warc.gz"
        unfinished, count = f"{path}.{task.taskAttemptId()}", 0
        packer = zlib.compressobj(level, wbits=GZIP)
        with system.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for row in range(len(batch)):
                    page_id, at, url, html, first_id, first_at = (batch[c][row].as_py() for c in ("page_id", "at", "url", "html", "first_id", "first_at"))
                    out.write(packer.compress(page_record(page_id, at, url, (html or "").encode(), (first_id, first_at), date)))
                    count += 1
            out.write(packer.flush())
        system.move(unfinished, path)
        yield pa.record_batch({"archive": pa.array([path.rsplit("/", 1)[1]]), "records": pa.array([count], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, level: int = 1) -> DataFrame:
    """Write a record per page, one gzip stream per file; return ``archive, records``.

    Reads ``page_id, url, html``. Of pages with the same payload of at least
    ``least_bytes`` bytes, that with the smallest ``page_id`` is a response (of
    repeated rows, one) and the others are revisits of it. Null html is an empty
    payload; a page without id is a response only if no page with an id has its payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.monotonically_increasing_id().alias("at"))
    rows = rows.withColumn("payload", F.when(F.octet_length("html") >= least_bytes, F.sha1(F.col("html").cast("binary"))).otherwise(F.concat(F.lit("row "), "at")))
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), F.col("page_id").alias("id"), F.col("at").alias("at"))
    first = rows.groupBy("payload").agg(F.min(order).alias("first"))
    marked = rows.join(first, "payload").select("page_id", "at", "url", "html", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"))
    return marked.mapInArrow(_written(folder, date, level), "archive string, records long")


def _normalised(source: str, target: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, root), (out_system, out_root) = _open_fs(source), _open_fs(target)
        out_system.create_dir(out_root)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                unfinished = f"{out_root}/{name}.{TaskContext.get().taskAttemptId()}"
                at, index = 0, []
                with system.open_input_stream(f"{root}/{name}", compression=None) as packed, out_system.open_output_stream(unfinished, compression=None) as out:
                    for record in read_records(inflated(packed)):
                        packer = zlib.compressobj(level, wbits=GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        index.append((at, len(member)))
                        at += len(member)
                with out_system.open_output_stream(f"{unfinished}.index", compression=None) as out:
                    out.write("".join(f"{a}\t{n}\n" for a, n in index).encode())
                out_system.move(f"{unfinished}.index", f"{out_root}/{name}.index")
                out_system.move(unfinished, f"{out_root}/{name}")
                yield pa.record_batch({"archive": pa.array([name]), "records": pa.array([len(index)], pa.int64())})

    return run


def normalise(archives: DataFrame, source: str, target: str, level: int = 4) -> DataFrame:
    """Rewrite the named ``archive`` files of ``source`` with one gzip member per record.

    Beside each file in ``target`` stands ``<archive>.index`` with the offset
    and length of every member. Returns ``archive, records``. An archive that
    ends inside a record stops the job.
    """
    return archives.select("archive").mapInArrow(_normalised(source, target, level), "archive string, records long")


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").split(":")[0]
    return int(number) if number else None


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_fs(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with system.open_input_stream(f"{root}/{name}.index", compression=None) as index:
                    places = [tuple(map(int, x.split(b"\t"))) for x in index.read().splitlines()]
                rows = []
                with system.open_input_file(f"{root}/{name}") as archive:
                    for at, size in places:
                        archive.seek(at)
                        head, _, block = zlib.decompress(archive.read(size), GZIP).partition(b"\r\n\r\n")
                        fields = _fields(head)
                        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        response = fields["warc-type"] == "response"
                        if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: the record at {at} does not match its digest")
                        rows.append((_page(fields["warc-record-id"]), int(_fields(http)["content-length"]), digest, fields["warc-type"], None if response else _page(fields["warc-refers-to"]), fields.get("warc-target-uri"), name, at))
                names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "offset")
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.record_batch({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))})

    return run


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, each fetched by its place in the index."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, archive string, offset long"
    return archives.select("archive").mapInArrow(_read(folder), schema)


def normalised_pages(spark: SparkSession, archives: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise archives and read their records back; one task per archive at most."""
    names = [r.archive for r in archives.select("archive").collect()]
    spread = spark.createDataFrame([(n,) for n in names], "archive string").repartition(max(1, len(names)))
    done = [r.archive for r in normalise(spread, source, target).collect()]
    return read_archives(spark.createDataFrame([(n,) for n in done], "archive string").repartition(max(1, len(done))), target)
