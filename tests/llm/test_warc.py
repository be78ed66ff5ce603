"""Tests that WARC records round-trip byte for byte. All pages and archives are synthetic."""

import gzip
import hashlib
import re
import tracemalloc
from pathlib import Path

import duckdb
import pytest

from imagelens.llm import queries, warc
from imagelens.sources.tables import create_literal_df
from tests.llm.corpus import prose, table, add_conflicting_columns

WARC_DATE = "2025-01-01T00:00:00Z"
LONG_PAYLOAD = f"WARC/1.1\r\n\r\né😀{prose(0, 20_000)}"
PAGES = [
    (7, "http://a.test/", LONG_PAYLOAD),
    (3, "http://b.test/x y\r\nWARC-Type: forged", LONG_PAYLOAD),
    (9, None, LONG_PAYLOAD),
    *((page_id, "http://c.test/", "é" * 50) for page_id in (10, 11, 11)),
    *((page_id, "http://d.test/", "x" * 99) for page_id in (12, 13)),
    (14, "", None),
    (15, "http://e.test/", ""),
    (16, "http://f.test/", "y" * 2000),
    (None, "http://g.test/", LONG_PAYLOAD),
]


def names(spark, *paths):
    return create_literal_df(
        spark, [[path and str(path)] for path in paths], "warc_file string"
    )


def make_warc_record(payload: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        ["WARC/1.0", *fields, f"Content-Length: {len(payload)}", "", ""]
    )
    return header.encode() + payload + b"\r\n\r\n"


def expected_records(pages) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("pages", pages.toArrow())
        return sorted(connection.sql(queries.WARC_RECORDS_SQL).fetchall(), key=str)


def test_sample_round_trip_matches_duckdb(spark, sample_dir):
    actual = queries.warc_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual), key=str) == expected_records(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    )


def test_edge_case_pages_round_trip_in_chunks_with_running_digests(any_spark, tmp_path):
    pages = table(any_spark, "pages", PAGES)
    files = warc.write_warc(
        warc.build_page_chunks(
            add_conflicting_columns(pages), WARC_DATE, chunk_bytes=1000
        ),
        str(tmp_path),
    )
    chunks = warc.read_warc(files, chunk_bytes=777)
    records = warc.parse_page_records(chunks).collect()
    assert sorted((row[:5] for row in records), key=str) == expected_records(pages)
    records_by_page = {row.page_id: row for row in records}
    assert records_by_page[3].url == "http://b.test/x%20y%0D%0AWARC-Type:%20forged"

    rows, payload = chunks.collect(), b""
    for chunk_number, chunk in enumerate(
        row for row in rows if row.record_id == records_by_page[3].record_id
    ):
        payload += chunk.data
        assert (chunk.chunk_number, chunk.bytes_so_far) == (chunk_number, len(payload))
        assert chunk.digest_so_far == hashlib.sha256(payload).hexdigest()
    assert payload == LONG_PAYLOAD.encode()
    assert max(len(row.data) for row in rows) == 777
    (revisit,) = (row for row in rows if row.record_id == records_by_page[7].record_id)
    assert (revisit.data, revisit.headers["warc-refers-to"]) == (
        b"",
        records_by_page[3].record_id,
    )


def test_files_conform_to_warc_spec_and_can_be_rewritten_from_chunks(spark, tmp_path):
    first = warc.write_warc(
        warc.build_page_chunks(table(spark, "pages", PAGES[:1]), WARC_DATE),
        str(tmp_path / "first"),
    )
    second = warc.write_warc(warc.read_warc(first, 5000), str(tmp_path / "second"))
    paths = [Path(files.first().warc_file) for files in (first, second)]
    written, rewritten = (gzip.decompress(path.read_bytes()) for path in paths)
    header, block = written.split(b"\r\n\r\n", 1)
    assert re.match(
        rb"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n",
        header,
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n")
    assert block.endswith(b"\r\n\r\n" + LONG_PAYLOAD.encode() + b"\r\n\r\n")
    assert rewritten == written
    assert list(paths[0].parent.iterdir()) == paths[:1]


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    chunks = warc.build_page_chunks(
        table(spark, "pages", PAGES[:1]), WARC_DATE, chunk_bytes=1000
    )
    with pytest.raises(Exception, match="out of order"):
        warc.write_warc(chunks.filter("chunk_number != 2"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_corrupt_files_yield_valid_records_and_an_error_row(spark, tmp_path):
    valid_record = make_warc_record(
        b"one", "WARC-Type: resource", "note: folded", "\tline", "Note: again"
    )
    contents = {
        "plain": valid_record,
        "cut": valid_record + make_warc_record(b"x" * 99)[:-50],
        "zipped": gzip.compress(valid_record)[:-9],
    }
    contents |= {"empty": b"", "page": b"<html>"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    chunks = warc.read_warc(
        names(spark, None, *(tmp_path / name for name in (*contents, "absent")))
    )
    rows = chunks.collect()
    assert sorted(Path(row.warc_file).name for row in rows if row.error) == [
        "absent",
        "cut",
        "page",
        "zipped",
    ]
    complete_records = {
        (Path(row.warc_file).name, row.data, row.headers["note"])
        for row in rows
        if row.is_last
    }
    assert complete_records >= {
        (name, b"one", "folded line, again") for name in ("plain", "cut")
    }
    with pytest.raises(Exception, match="Error: "):
        warc.parse_page_records(chunks).collect()


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    size = 48 << 20
    (tmp_path / "big").write_bytes(gzip.compress(make_warc_record(bytes(size)), 1))
    tracemalloc.start()
    n_bytes = sum(
        len(chunk["data"])
        for chunk in warc.read_file_chunks(str(tmp_path / "big"), warc.CHUNK_BYTES)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == size > 10 * peak


def test_empty_input_writes_no_files(spark, tmp_path):
    files = warc.write_warc(
        warc.build_page_chunks(table(spark, "pages", []), WARC_DATE), str(tmp_path)
    )
    assert (
        files.collect()
        == warc.parse_page_records(warc.read_warc(files)).collect()
        == []
    )
