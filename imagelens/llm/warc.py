"""Read and write WARC archives (ISO 28500) as a chunked record table.

The table has one row per record and chunk number. Each row repeats its record's header fields and holds at most one
payload chunk, so records of any size can be read, processed in Spark and written without being fully loaded into
memory. Digests are computed incrementally, chunk by chunk.
"""

import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import file_task_count
from imagelens.sources.files import create_file, open_file

CHUNK_BYTES = 64 << 10

CHUNK_COLUMNS = (
    "record_id",
    "chunk_number",
    "is_last",
    "headers",
    "http_headers",
    "data",
)
_READ_SCHEMA = (
    "record_id string, chunk_number bigint, is_last boolean, headers map<string, string>, http_headers binary, "
    "data binary, bytes_so_far bigint, digest_so_far string, warc_file string, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 4 << 20
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 256


def build_page_chunks(
    pages: DataFrame,
    capture_time: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunked record table for `write_warc`, with one record per row of `pages` (page_id, url, html).

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record, and the others
    become revisit records that refer to it and have no payload. Duplicate rows produce duplicate records, and a page
    with a null id is always a response.

    Whitespace and control characters in a url are percent-encoded, and a null url becomes about:blank.
    `capture_time` is an ISO 8601 timestamp. Payloads are never truncated, empty input produces no records, and other
    columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_payloads = pages.select(
        "page_id",
        _escape_header_url(coalesce("url", lit("about:blank"))).alias("uri"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    eligible = page_payloads.where(
        f"size >= {min_revisit_bytes} AND page_id IS NOT NULL"
    ).groupBy("digest")
    originals = eligible.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("latest")
    )
    records = lookup(
        page_payloads,
        originals.where("original < latest").drop("latest"),
        ["digest"],
        "left",
        wide=True,
    )
    records = records.withColumn(
        "original", expr("if(page_id > original, original, null)")
    )

    is_revisit = col("original").isNotNull()
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_headers = concat(
        lit(http_prefix), col("size").cast("string"), lit("\r\n\r\n")
    ).cast("binary")
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    fields = {
        "warc-type": when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": _record_id("page_id"),
        "warc-date": lit(capture_time),
        "warc-target-uri": col("uri"),
        "warc-payload-digest": concat(lit("sha256:"), "digest"),
        "warc-profile": when(is_revisit, _REVISIT_PROFILE),
        "warc-refers-to": when(is_revisit, _record_id("original")),
        "page-id": col("page_id"),
        "refers-to-page-id": col("original"),
        "content-type": lit("application/http; msgtype=response"),
        "content-length": octet_length(http_headers).cast("long") + stored_bytes,
    }
    headers = map_from_arrays(
        lit(list(fields)), array(*(value.cast("string") for value in fields.values()))
    )
    unchunked_records = records.select(
        _record_id("page_id").alias("record_id"),
        headers.alias("headers"),
        http_headers.alias("http_headers"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        floor(greatest(stored_bytes - 1, lit(0)) / chunk_bytes).alias("last"),
    )
    chunks = unchunked_records.withColumn(
        "chunk_number", explode(sequence(lit(0), "last"))
    ).withColumns(
        {
            "is_last": expr("chunk_number = last"),
            "data": expr(
                f"substring(payload, int(chunk_number * {chunk_bytes} + 1), {chunk_bytes})"
            ),
        }
    )
    return chunks.select(*CHUNK_COLUMNS)


def write_warc(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write each partition of a chunked record table to a .warc.gz file in a new directory, `output_dir`.

    Each record is a separate gzip member. A record's chunks must be contiguous and in order within one partition, as
    they are after `build_page_chunks` or `read_warc` and any record-level filter; otherwise the job fails. Null header
    fields are omitted. Files are written atomically, and a retried task overwrites its own file.

    Returns (warc_file, n_records). Empty input produces no files.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        if first_row := next(rows, None):
            uri = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with create_file(uri, output_dir) as file:
                n_records = _write_records(itertools.chain([first_row], rows), file)
            yield pa.record_batch({"warc_file": [uri], "n_records": [n_records]})

    return materialize(
        chunks.select(*CHUNK_COLUMNS).mapInArrow(
            write_partition, "warc_file string, n_records bigint"
        )
    )


def read_warc(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in `warc_file` into a chunked record table, skipping null paths.

    `headers` has lowercase keys. `data` holds one chunk of the payload, which in an HTTP record is the content after
    `http_headers`; an empty payload produces one empty chunk. `bytes_so_far` and `digest_so_far` (SHA-256) cover the
    payload up to the end of the chunk. A missing or truncated file produces any readable chunks followed by one row
    with `error` set. A record is complete only if it has a chunk with `is_last` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in [uri for batch in batches for uri in batch["warc_file"].to_pylist()]:
            rows, buffered_bytes = [], 0
            for row in read_file_chunks(uri, chunk_bytes):
                rows.append({**row, "warc_file": uri})
                buffered_bytes += len(row.get("data", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select("warc_file").dropna()
    return paths.repartition(file_task_count(paths, 1)).mapInArrow(
        read_files, _READ_SCHEMA
    )


def parse_page_records(chunks: DataFrame) -> DataFrame:
    """Parse `read_warc` output into one row per page record, failing on a read error or payload digest mismatch.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, record_id, url and n_chunks. For a
    response, the size and digest are computed from its chunks. For a revisit, they come from its headers and describe
    the referenced payload.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    stated_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    stated_size = regexp_extract(
        col("http_headers").cast("string"), r"(?im)^content-length:\s*(\d+)", 1
    )
    mismatch = when(
        ~is_revisit & (col("digest_so_far") != stated_digest),
        "a payload does not match its digest",
    )
    error_message = concat("warc_file", lit(": "), coalesce("error", mismatch))
    digest = when(error_message.isNotNull(), raise_error(error_message)).when(
        is_revisit, stated_digest
    )
    return chunks.where("is_last OR error IS NOT NULL").select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, stated_size.try_cast("long"))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        digest.otherwise(col("digest_so_far")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "record_id",
        headers["warc-target-uri"].alias("url"),
        (col("chunk_number") + 1).alias("n_chunks"),
    )


def read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the `read_warc` rows for a single file."""
    try:
        with open_file(uri) as file:
            stream = io.BufferedReader(file, _BATCH_BYTES)
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("expected the start of a record")
    except (OSError, EOFError, ValueError, zlib.error) as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _record_id(page_id_column: str) -> Column:
    """Build a name-based UUID from the page id and digest, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id_column, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_header_url(url: Column) -> Column:
    unsafe_regex = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(unsafe_regex), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return when(
        url.rlike(unsafe_regex), concat_ws("", transform(split(url, ""), escape_char))
    ).otherwise(url)


def _write_records(chunks: Iterable[dict], file: BinaryIO) -> int:
    n_records = 0
    expected_key = None
    remaining_bytes = 0
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_number"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"Chunk {chunk['chunk_number']} of record {chunk['record_id']} is out of order"
            )
        if expected_key is None:
            fields, http_headers = dict(chunk["headers"]), chunk["http_headers"] or b""
            lines = (
                f"{_canonical_header_name(name)}: {value}\r\n"
                for name, value in fields.items()
                if value is not None
            )
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=zlib.MAX_WBITS | 16)
            file.write(
                compressor.compress(
                    f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_headers
                )
            )
            remaining_bytes = int(fields["content-length"]) - len(http_headers)
        file.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        expected_key = (
            None
            if chunk["is_last"]
            else (chunk["record_id"], chunk["chunk_number"] + 1)
        )
        if chunk["is_last"]:
            if remaining_bytes:
                raise ValueError(
                    f"Record {chunk['record_id']} does not have its stated length"
                )
            file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
            n_records += 1
    if expected_key:
        raise ValueError(f"Record {expected_key[0]} lacks its last chunk")
    return n_records


def _canonical_header_name(name: str) -> str:
    """Return a header name with the capitalisation used by the WARC standard."""
    return (
        name.title()
        .replace("Warc-", "WARC-")
        .replace("-Uri", "-URI")
        .replace("Record-Id", "Record-ID")
    )


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_header_fields(_read_header_block(stream, _MAX_HEADER_BYTES))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record states no length")
    remaining_bytes = int(headers["content-length"])
    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers = _read_header_block(
            stream, min(remaining_bytes, _MAX_HEADER_BYTES)
        )
        remaining_bytes -= len(http_headers)
    record = {
        "record_id": headers.get("warc-record-id"),
        "headers": headers,
        "http_headers": http_headers,
    }
    digest = hashlib.sha256()
    for chunk_number, start in enumerate(
        range(0, max(remaining_bytes, 1), chunk_bytes)
    ):
        stop = min(start + chunk_bytes, remaining_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise EOFError("a record breaks off")
        digest.update(data)
        progress = {
            "bytes_so_far": stop,
            "digest_so_far": digest.hexdigest(),
            "is_last": stop == remaining_bytes,
        }
        yield {**record, **progress, "chunk_number": chunk_number, "data": data}


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, consuming at most `max_bytes` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if not line.strip(b"\r\n"):
            break
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse a header block, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields, name = {}, None
    for line in header_block.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
