"""Helpers for reading the arrivals stream and running queries with the `availableNow` trigger.

Each job processes all available data and then stops. When restarted on the same warehouse, it resumes from
its checkpoint. No job sets a watermark, because redeliveries and late studies must be handled at any delay.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from imagelens.plans.lineage import materialize
from imagelens.sources import files
from imagelens.sources.tables import SCHEMAS
from imagelens.sources.warehouse import StreamProgress, StoredTable, Warehouse

# State never expires, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's output belongs to a lost checkpoint, as continuing would silently skip rows."""

    def __init__(self, stream: str, output_path: str) -> None:
        super().__init__(
            f"{output_path} was written under another checkpoint of the stream {stream}. "
            "Restore that checkpoint, or run the stream into a new warehouse."
        )


def read_arrivals(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream arrivals from a landing folder of Parquet files or from a single Parquet file."""
    path = files.as_uri(path)
    if files.is_file(path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS["arrivals"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def append_to_files(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Append a stream to Spark's exactly-once Parquet sink and return the sink's full contents."""
    output_path = f"{warehouse.stream_folder(name)}/rows"
    if _read_stream_id(warehouse, name) is None and files.list_folder(
        f"{output_path}/_spark_metadata"
    ):
        raise CheckpointMismatch(name, output_path)
    _run_to_completion(
        df.writeStream.format("parquet").option("path", output_path), warehouse, name
    )
    return warehouse.spark.read.schema(df.schema).parquet(output_path)


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, StreamProgress], object],
    tables: Sequence[StoredTable] = (),
    output_mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and its progress. The last batch may be replayed after a restart.

    `tables` lists the sinks that detect replays by batch ID. Batch IDs reset with each new checkpoint, so
    `CheckpointMismatch` is raised if any of these tables was written under a different one.
    """
    for table in tables:
        if table.progress.stream_id not in (None, _read_stream_id(warehouse, name)):
            raise CheckpointMismatch(name, table.path)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, StreamProgress(batch_id, _read_stream_id(warehouse, name)))

    _run_to_completion(
        df.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        warehouse,
        name,
    )


def upsert_updates(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    key_columns: list[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into the table `name` and return its contents."""
    table = warehouse.table(name)
    if not table.exists:
        table.replace(transform(create_empty_batch(aggregated_df)))

    def upsert_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        # Evaluate the batch even if it is already committed, because that is what updates the state store.
        updates_df = materialize(batch_df)
        if progress.batch > table.progress.batch:
            table.upsert(transform(updates_df), key_columns, progress=progress)

    for_each_batch(aggregated_df, warehouse, name, upsert_batch, [table], "update")
    return table.read()


def load_or_compute_snapshot(
    table: StoredTable, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the snapshot, computing and storing it on the first run so that all arrivals share one baseline."""
    return table.read() if table.exists else table.replace(compute())


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the schema of `stream`."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    )
    return stream.sparkSession.range(0).select(*columns)


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.stream_folder(name)}/checkpoint"


def _read_stream_id(warehouse: Warehouse, name: str) -> str | None:
    """Return the streaming query ID from the checkpoint metadata, or None if there is no checkpoint."""
    metadata_path = f"{_checkpoint_path(warehouse, name)}/metadata"
    return (
        json.loads(files.read_file(metadata_path))["id"]
        if files.is_file(metadata_path)
        else None
    )


def _run_to_completion(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    writer = writer.option("checkpointLocation", _checkpoint_path(warehouse, name))
    with _state_store_config(warehouse.spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies the config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
