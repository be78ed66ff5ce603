"""File I/O for archives stored as `<folder>/<dataset>/<source_file>`.

Tasks list, read and write the files directly. Spark's `binaryFile` source would skip empty files, which
must be reported, and would carry file content through joins that only need the path.
"""

import hashlib
import itertools
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from imagelens.plans.lineage import materialize, materialize_parquet
from imagelens.plans.parallelism import file_task_count
from imagelens.sources import files
from imagelens.sources.tables import create_literal_df

_ENTRY_ARROW_TYPE = pa.struct(
    {
        "dataset": pa.string(),
        "source_file": pa.string(),
        "path": pa.string(),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_SCHEMA = "dataset string, source_file string, path string, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_TASK = 50

# Names come from input data, so unsafe characters are percent-encoded to prevent path traversal.
_UNSAFE_CHAR_PATTERN = re.compile(r"[%/\\\x00]|\A\.")
_ENCODED_CHAR_PATTERN = re.compile(r"%(25|2F|5C|00|2E)")
_EMPTY_NAME = "%"
_MAX_NAME_BYTES = 255


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return (dataset, source_file, path) for every file under `folder`.

    A top-level file is treated as its own dataset, named after the file without its extension. The tree is
    listed breadth-first, with each level's directories distributed across tasks that stream entries in batches.
    """
    folder = files.as_uri(folder)

    def parse_entry(path: str, is_folder: bool) -> tuple:
        dataset, _, name = path.removeprefix(f"{folder}/").partition("/")
        dataset, name = (
            (dataset, name) if name else (posixpath.splitext(dataset)[0], dataset)
        )
        return _decode_name(dataset), _decode_name(name), path, is_folder

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = [parent for batch in batches for parent in batch["path"].to_pylist()]
        entries = (
            parse_entry(*entry)
            for parent in parents
            for entry in files.scan_folder(parent)
        )
        while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_ARROW_TYPE))

    listing = level = materialize_parquet(
        create_literal_df(spark, [[folder]], "path string").mapInArrow(
            list_level, _ENTRY_SCHEMA
        )
    )
    while not (parents := level.filter("is_folder").select("path")).isEmpty():
        level = materialize_parquet(
            parents.repartition(file_task_count(parents, 1), "path").mapInArrow(
                list_level, _ENTRY_SCHEMA
            )
        )
        listing = listing.union(level)
    return repartition_listing(listing.filter("NOT is_folder").drop("is_folder"))


def repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a materialized file listing by path so its files can be opened in parallel."""
    return listing.repartition(file_task_count(listing, _FILES_PER_TASK), "path")


def archive_path(folder: str) -> Column:
    """Build each row's archive path under `folder` from its `dataset` and `source_file`."""
    folder = files.as_uri(folder)

    def build_archive_paths(datasets: pa.Array, names: pa.Array) -> pa.Array:
        pairs = zip(datasets.to_pylist(), names.to_pylist(), strict=True)
        return pa.array([_archive_path(folder, *pair) for pair in pairs], pa.string())

    return arrow_udf(build_archive_paths, "string")("dataset", "source_file")


def path_or_content(archives: DataFrame) -> Column:
    """Return the `path` column if present, otherwise `content`, aliased as `location`."""
    return col("path" if "path" in archives.columns else "content").alias("location")


def read_content(source: str | bytes) -> bytes:
    """Return the bytes for a `path_or_content` value, reading the file if it is a path."""
    return files.read_file(source) if isinstance(source, str) else source


def with_archive_checksums(archives: DataFrame) -> DataFrame:
    """Add each archive's `actual_md5` and `n_bytes`, and drop its content."""
    if "path" not in archives.columns:
        return archives.selectExpr(
            "* EXCEPT (content)",
            "md5(content) AS actual_md5",
            "bigint(length(content)) AS n_bytes",
        )

    def compute_checksums(paths: pa.Array) -> pa.Array:
        contents = map(files.read_file, paths.to_pylist())
        checksums = [
            (hashlib.md5(content, usedforsecurity=False).hexdigest(), len(content))
            for content in contents
        ]
        return pa.array(
            checksums, pa.struct({"actual_md5": pa.string(), "n_bytes": pa.int64()})
        )

    with_checksums = archives.withColumn(
        "sums",
        arrow_udf(compute_checksums, "actual_md5 string, n_bytes bigint")("path"),
    )
    return with_checksums.select(*archives.columns, "sums.*")


def write_archives(archives: DataFrame, folder: str, staging_folder: str) -> DataFrame:
    """Write or copy the archives into `folder` and return their (dataset, source_file, path).

    Files become visible only once fully written. Names over the filename length limit are truncated and
    suffixed with a hash to keep them unique.
    """
    folder, staging_folder = files.as_uri(folder), files.as_uri(staging_folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for dataset, name, source in zip(*batch.columns, strict=True):
                paths.append(_archive_path(folder, dataset.as_py(), name.as_py()))
                files.write_file(
                    paths[-1], read_content(source.as_py()), staging_folder
                )
            yield batch.drop_columns("location").append_column(
                "path", pa.array(paths, pa.string())
            )

    archive_sources = archives.select(
        "dataset", "source_file", path_or_content(archives)
    )
    return materialize(
        archive_sources.mapInArrow(
            write_partition, "dataset string, source_file string, path string"
        )
    )


def move_archives(listing: DataFrame, source_folder: str, target_folder: str) -> None:
    """Move the listed files from `source_folder` to `target_folder`, preserving their relative paths."""
    source_folder, target_folder = files.as_uri(source_folder), files.as_uri(
        target_folder
    )

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Skip missing files, since an earlier attempt of this task may have already moved them.
            for path in filter(files.is_file, batch["path"].to_pylist()):
                files.move_file(path, target_folder + path.removeprefix(source_folder))
            yield pa.record_batch({"done": [batch.num_rows]})

    listing.select("path").mapInArrow(move_partition, "done bigint").write.save(
        format="noop", mode="append"
    )


def _archive_path(folder: str, dataset: str, source_file: str) -> str:
    return f"{folder}/{_encode_name(dataset)}/{_encode_name(source_file)}"


def _encode_name(name: str) -> str:
    encoded = (
        _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _EMPTY_NAME
    )
    if len(encoded.encode()) <= _MAX_NAME_BYTES:
        return encoded
    return f"{encoded[:40]}%-{hashlib.sha256(name.encode()).hexdigest()}"


def _decode_name(name: str) -> str:
    return (
        ""
        if name == _EMPTY_NAME
        else _ENCODED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), name)
    )
