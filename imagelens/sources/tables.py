"""Schemas and readers for the input tables, each a `<name>.parquet` file or folder in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PIXEL_FIELDS = "height int, width int, channels int, dtype string, pixels binary"

SCHEMAS = {
    "images": (
        f"source_file string, split string, split_index bigint, label int, {_PIXEL_FIELDS}, "
        "hospital_id bigint, device_id bigint, patient_id bigint, study_date date, view_position string"
    ),
    "archive_files": "source_file string, dataset string, content binary",
    "checksums": "source_file string, expected_md5 string",
    "split_sizes": "source_file string, dataset string, split string, expected_images bigint",
    "arrivals": (
        "arrival_id bigint, batch_id bigint, source_uri string, hospital_id bigint, device_id bigint, "
        "patient_id bigint, study_time timestamp_ntz, arrived_at timestamp_ntz, split string, label int, "
        f"{_PIXEL_FIELDS}"
    ),
    "image_ledger": (
        "ledger_key string, source_uris array<string>, status string, last_error string, attempts int, "
        "code_version int, first_seen timestamp_ntz, last_seen timestamp_ntz"
    ),
    "scores": "model_name string, split string, split_index bigint, label int, score double",
    "review_requests": "request_id bigint, image_id string, split string, split_index bigint",
    "exported_images": f"export_id bigint, split string, label int, {_PIXEL_FIELDS}",
    "patients": "patient_id bigint, birth_year int",
    "hospitals": "hospital_id bigint, hospital_name string, held_out boolean",
    "devices": "device_id bigint, hospital_id bigint, scanner_model string",
}

# The `dataset` value that identifies the `images` table in `split_sizes`.
COLLECTION_DATASET = "core"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from Parquet or from a `.csv` file with a header, such as a publisher-provided list."""
    reader = spark.read.schema(SCHEMAS[name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)


def read_collection_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published split sizes for the `images` table."""
    return read_table(spark, data_dir, "split_sizes").filter(
        f"dataset = '{COLLECTION_DATASET}'"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as a fitted model, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
