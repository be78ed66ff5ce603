"""Read images from `.npz` archives containing `<split>_images` and `<split>_labels` arrays.

The archives DataFrame has `dataset`, `source_file` and either a `content` or a `path` column. Python only
reads the files; layout validation and image indexing run in Spark using the array headers.
Nothing is ever unpickled.
"""

import io
import itertools
import math
import zipfile
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import running_totals
from imagelens.plans.parallelism import file_task_count
from imagelens.sources import files
from imagelens.sources.archive_folder import read_content, path_or_content
from imagelens.spec import FORMAT_COLUMNS, STANDARD_DTYPE

_ARRAYS_SCHEMA = "array<struct<key: string, shape: array<bigint>, dtype: string, all_finite: boolean>>"
_IMAGES_SCHEMA = (
    "dataset string, source_file string, split string, split_index bigint, label int, "
    "height int, width int, channels int, dtype string, pixels binary"
)

# Validation failures that prevent an archive from loading. Only the first match is reported.
_PROBLEM_CONDITIONS = {
    "not_intact": "arrays IS NULL",
    "missing_labels": "exists(pairs, p -> p.labels IS NULL)",
    "stray_array": "size(arrays) > 2 * size(pairs)",
    "not_numeric": "exists(arrays, a -> a.dtype NOT RLIKE '^(u?int|float)[0-9]+$')",
    "bad_rank": "exists(pairs, p -> size(p.images.shape) NOT IN (3, 4) OR array_contains(p.images.shape, 0))",
    "label_mismatch": """exists(pairs, p -> NOT get(p.labels.shape, 0) <=> get(p.images.shape, 0)
        OR exists(slice(p.labels.shape, 2, size(p.labels.shape)), axis -> axis != 1))""",
}

# Large arrays are split into parts of about this many values so that tasks can decode them in parallel.
VALUES_PER_PART = 1 << 25
_PARTS_PER_TASK = 50
_VALUES_PER_READ = 1 << 20


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Return each archive's `arrays` metadata, image/label `pairs` by split, and validation `problem`, if any."""

    def archive_arrays(locations: pa.Array) -> pa.Array:
        fields = {
            "key": pa.string(),
            "shape": pa.list_(pa.int64()),
            "dtype": pa.string(),
            "all_finite": pa.bool_(),
        }
        return pa.array(
            [_describe_archive(read_content(loc.as_py())) for loc in locations],
            pa.list_(pa.struct(fields)),
        )

    pairs_sql = """transform(filter(arrays, a -> endswith(a.key, '_images')), images -> named_struct(
        'split', left(images.key, length(images.key) - 7),
        'images', images,
        'labels', get(filter(arrays, a -> a.key = left(images.key, length(images.key) - 7) || '_labels'), 0)))"""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _PROBLEM_CONDITIONS.items()
    )
    arrays_col = arrow_udf(archive_arrays, _ARRAYS_SCHEMA).asNondeterministic()(
        path_or_content(archives_df)
    )
    return (
        archives_df.select("dataset", "source_file", arrays_col.alias("arrays"))
        .withColumn("pairs", expr(pairs_sql))
        .withColumn("problem", expr(f"CASE {when_clauses} END"))
    )


def build_archive_manifest(inspected_df: DataFrame) -> DataFrame:
    """Return one row per array in each intact archive."""
    return inspected_df.select("source_file", "dataset", inline("arrays"))


def discover_splits(inspected_df: DataFrame) -> DataFrame:
    """Return one row per archive with its splits and either its image count or its validation failure."""
    return inspected_df.selectExpr(
        "source_file",
        "dataset",
        "array_join(sort_array(pairs.split), ',') AS splits",
        "problem",
        "problem IS NULL AS loadable",
        "if(problem IS NULL, aggregate(pairs, 0L, (n, p) -> n + get(p.images.shape, 0)), NULL) AS n_images",
    )


def summarize_archive_formats(inspected_df: DataFrame) -> DataFrame:
    """Return one row per split of each loadable archive, matching the schema of `checks.image_formats`.

    Validation is per array: a wrong dtype or a non-finite value in either the images or the labels
    flags every image in the array.
    """
    pairs_df = inspected_df.filter("problem IS NULL").select(
        "dataset", "source_file", inline("pairs")
    )
    has_standard_dtype = (
        f"images.dtype = '{STANDARD_DTYPE}' AND labels.dtype = '{STANDARD_DTYPE}'"
    )
    return pairs_df.selectExpr(
        "dataset",
        "source_file",
        "split",
        "int(images.shape[1]) AS height",
        "int(images.shape[2]) AS width",
        "int(coalesce(get(images.shape, 3), 1)) AS channels",
        "images.dtype",
        "images.shape[0] AS n_images",
        "0L AS n_repeats",
        f"if({has_standard_dtype}, 0, images.shape[0]) AS n_wrong_dtype",
        "if(images.all_finite AND labels.all_finite, 0, images.shape[0]) AS n_non_finite",
    )


def read_images(
    archives_df: DataFrame, inspected_df: DataFrame, part_values: int = VALUES_PER_PART
) -> DataFrame:
    """Decode the loadable archives into one row per image.

    Within a dataset and split, `split_index` is contiguous across archives, ordered by file name.
    Index offsets are computed from the headers, so decoded pixels are never shuffled.
    """
    arrays_df = summarize_archive_formats(inspected_df).select(
        "dataset", "source_file", "split", *FORMAT_COLUMNS, "n_images"
    )
    cumulative_df = running_totals(
        arrays_df, ["dataset", "split"], ["source_file"], ["n_images"]
    )
    parts_df = materialize(
        cumulative_df.withColumn(
            "step",
            expr(f"greatest({part_values} DIV (bigint(height) * width * channels), 1)"),
        )
        .withColumn("start", expr("explode(sequence(0, n_images - 1, step))"))
        .selectExpr(
            "dataset",
            "source_file",
            "split",
            *FORMAT_COLUMNS,
            "start",
            "least(step, n_images - start) AS count",
            "n_images_running - n_images + start AS first_index",
        )
    )
    locations_df = archives_df.select(
        "dataset", "source_file", path_or_content(archives_df)
    )
    joined_df = lookup(
        locations_df,
        parts_df,
        ["dataset", "source_file"],
        wide="path" not in archives_df.columns,
    )
    if "path" in archives_df.columns:
        joined_df = joined_df.repartition(
            file_task_count(parts_df, _PARTS_PER_TASK), "location", "start"
        )
    return joined_df.mapInArrow(_decode_parts, _IMAGES_SCHEMA)


def _describe_archive(content: bytes) -> list[dict] | None:
    """Return metadata for each array, or None if the archive is corrupt.

    Takes in-memory bytes so that storage errors cannot be mistaken for corruption.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = archive.namelist()
            if (
                not names
                or len(set(names)) < len(names)
                or not all(name.endswith(".npy") for name in names)
            ):
                return None
            return [_describe_array(archive, name) for name in names]
    except MemoryError:
        raise
    except Exception:
        # Corrupt data can raise almost any exception type from zipfile, its decompressors or the header parser.
        return None


def _describe_array(archive: zipfile.ZipFile, name: str) -> dict:
    with archive.open(name) as member:
        shape, _, dtype = _read_header(member)
        remaining_bytes = 0 if dtype.hasobject else math.prod(shape) * dtype.itemsize
        all_finite = None if dtype.hasobject else True
        # Read the member to EOF to trigger the CRC check.
        while block := member.read(_VALUES_PER_READ * max(dtype.itemsize, 1)):
            if dtype.kind == "f" and all_finite:
                all_finite = bool(
                    np.isfinite(np.frombuffer(block[:remaining_bytes], dtype)).all()
                )
            remaining_bytes = max(remaining_bytes - len(block), 0)
    if remaining_bytes or min(shape, default=0) < 0:
        raise ValueError(f"{name} does not hold an array of shape {shape}")
    return {
        "key": name.removesuffix(".npy"),
        "shape": shape,
        "dtype": dtype.name,
        "all_finite": all_finite,
    }


def _read_header(member: IO[bytes]) -> tuple[tuple[int, ...], bool, np.dtype]:
    """Parse a `.npy` header and return `(shape, fortran_order, dtype)`."""
    major, _ = npy.read_magic(member)
    if major not in (1, 2, 3):
        raise ValueError(f"Unknown array format {major}")
    return (
        npy.read_array_header_1_0(member)
        if major == 1
        else npy.read_array_header_2_0(member)
    )


def _read_rows(
    archive: zipfile.ZipFile, key: str, start: int, count: int
) -> np.ndarray:
    """Read a slice along the first axis as a row-major, little-endian array with one flattened entry per row."""
    with archive.open(f"{key}.npy") as member:
        shape, fortran_order, dtype = _read_header(member)
        row_bytes = math.prod(shape[1:]) * dtype.itemsize
        if fortran_order:
            full_array = np.frombuffer(
                member.read(shape[0] * row_bytes), dtype
            ).reshape(shape, order="F")
            values = full_array[start : start + count]
        else:
            member.seek(start * row_bytes, io.SEEK_CUR)
            values = np.frombuffer(member.read(count * row_bytes), dtype)
    return np.ascontiguousarray(values.reshape(count, -1), dtype.newbyteorder("<"))


def _decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode parts into image rows, combining small parts to reduce Arrow's per-batch overhead."""
    for batch in batches:
        n_values = math.prod(
            batch[axis].to_numpy() for axis in ("count", "height", "width", "channels")
        )
        _, starts, sizes = np.unique(
            (n_values.cumsum() - n_values) // _VALUES_PER_READ,
            return_index=True,
            return_counts=True,
        )
        for start, size in zip(starts, sizes, strict=True):
            yield _build_image_batch(batch.slice(start, size))


def _build_image_batch(parts: pa.RecordBatch) -> pa.RecordBatch:
    indices, labels, pixels = [], [], []
    for location, archive_parts in itertools.groupby(
        parts.to_pylist(), lambda part: part["location"]
    ):
        source = (
            files.open_file(location)
            if isinstance(location, str)
            else io.BytesIO(location)
        )
        with source, zipfile.ZipFile(source) as archive:
            for part in archive_parts:
                row_span = part["start"], part["count"]
                indices.extend(
                    range(part["first_index"], part["first_index"] + part["count"])
                )
                labels.extend(
                    map(
                        _as_label,
                        _read_rows(archive, f"{part['split']}_labels", *row_span)
                        .ravel()
                        .tolist(),
                    )
                )
                pixels.extend(
                    image.tobytes()
                    for image in _read_rows(
                        archive, f"{part['split']}_images", *row_span
                    )
                )
    part_indices = np.repeat(np.arange(parts.num_rows), parts["count"])
    return (
        parts.select(["dataset", "source_file", "split", *FORMAT_COLUMNS])
        .take(part_indices)
        .add_column(3, "split_index", pa.array(indices, pa.int64()))
        .add_column(4, "label", pa.array(labels, pa.int32()))
        .append_column("pixels", pa.array(pixels, pa.binary()))
    )


def _as_label(value: float) -> int | None:
    """Cast a label to int. NaN and values outside the int32 range become null and later fail label validation."""
    return int(value) if -(1 << 31) <= value < 1 << 31 else None
