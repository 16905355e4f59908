"""Archives: a round trip over made-up pages, and damaged input."""

from __future__ import annotations

import zlib

import pytest

from lendkit.llm.archives import inflated, normalised_pages, read_records, write_archives


def test_pages_survive_normalising(spark, tmp_path):
    pages = [(3, "http://a/ b", "same"), (1, None, "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é" * 300_000), (None, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    source, target = str(tmp_path / "whole"), str(tmp_path / "members")
    written = [tuple(r) for r in write_archives(df, source).collect()]
    archives = spark.createDataFrame(written, "archive string, records long")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in normalised_pages(spark, archives, source, target).collect()]
    expected = [(3, 4, "revisit", 1), (1, 4, "response", None), (1, 4, "revisit", 1), (2, 0, "response", None), (4, 0, "revisit", 2), (5, 600_000, "response", None), (None, 4, "revisit", 1)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_record_cut_short_is_an_error(tmp_path):
    path = tmp_path / "cut.gz"
    packer = zlib.compressobj(wbits=31)
    path.write_bytes(packer.compress(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc") + packer.flush())
    with path.open("rb") as source, pytest.raises(ValueError, match="inside a record"):
        list(read_records(inflated(source)))
