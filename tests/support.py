"""Helpers for building small test inputs and comparing results."""

import contextlib
import datetime
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from imagelens.queries import sql
from imagelens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

MONDAY = datetime.datetime(2025, 7, 7)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_duckdb_query(data_dir: str, query_name: str) -> tuple[list[str], list[dict]]:
    """Run the named query's SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql.statement(query_name))
        return result.columns, [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def picture(seed: int, label: int | None = 0) -> np.ndarray:
    """Generate a 28x28 noise image. Label 1 tends to have lower contrast and a slightly brighter upper half."""
    rng = np.random.default_rng(seed)
    is_positive = label == 1
    # Contrast is uniformly distributed, so no valid image falls below the low-variance outlier threshold by chance.
    values = rng.normal(
        rng.normal(120, 8), 33 + seed * 7 % 15 - 5 * is_positive, (28, 28)
    )
    values[:14] += rng.normal(8 * is_positive, 5)
    return values.clip(0, 255).astype(np.uint8)


def pixel_columns(values: np.ndarray) -> dict:
    height, width, channels = (*values.shape, 1)[:3]
    return {
        "height": height,
        "width": width,
        "channels": channels,
        "dtype": values.dtype.name,
        "pixels": values.tobytes(),
    }


def make_image_row(
    split: str, index: int, label: int | None, values: np.ndarray, **columns
) -> dict:
    return {
        "source_file": "a.npz",
        "split": split,
        "split_index": index,
        "label": label,
        **pixel_columns(values),
        **columns,
    }


def make_arrival_row(arrival_id: int, values: np.ndarray, **columns) -> dict:
    timestamp = MONDAY + datetime.timedelta(minutes=arrival_id)
    return {
        "arrival_id": arrival_id,
        "batch_id": 1,
        "source_uri": f"pacs://site.invalid/{arrival_id}",
        "hospital_id": 1,
        "study_time": timestamp,
        "arrived_at": timestamp,
        "split": "train",
        "label": 0,
        **pixel_columns(values),
        **columns,
    }


def make_npz(compressed: bool = False, **arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(buffer, **arrays)
    return buffer.getvalue()


def make_split_arrays(seed: int = 0, **sizes: int) -> dict[str, np.ndarray]:
    """Build the arrays for a valid archive with the given split sizes and alternating labels."""
    arrays = {}
    for i, (split, size) in enumerate(sizes.items()):
        labels = np.arange(size, dtype=np.uint8) % 2
        seeds = 100_000 * seed + 10_000 * i + np.arange(size)
        arrays[f"{split}_images"] = np.stack(list(map(picture, seeds, labels)))
        arrays[f"{split}_labels"] = labels[:, None]
    return arrays


def assert_same_rows(
    actual: Sequence[Mapping], expected: Sequence[Mapping], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row: Mapping) -> str:
        return repr(
            [
                row[column]
                for column in sorted(row)
                if not isinstance(row[column], (float, list))
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            column: (actual_row[column], expected_row[column])
            for column in actual_row
            if not _is_close(actual_row[column], expected_row[column], tolerance)
        }
        assert not mismatches, f"{mismatches} in {sort_key(expected_row)[:300]}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and actual and isinstance(actual[0], float):
        # Vectors may be in single precision.
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=2e-7, atol=tolerance
        )
    return actual == expected
