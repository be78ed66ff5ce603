"""Streaming ingestion of arrivals into the metadata table, the quarantine table and the ledger."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from imagelens.functions.pixels import content_hash
from imagelens.jobs.intake import process_arrivals
from imagelens.jobs.ledger import StoredLedger
from imagelens.operators.feed import (
    PARTITION_COLUMNS,
    PROVENANCE_COLUMNS,
    deduplicate_arrivals,
    repartition_for_write,
    with_dates,
    with_errors,
)
from imagelens.operators.profile import with_statistics
from imagelens.plans.lineage import materialize
from imagelens.sources.warehouse import StreamProgress, Warehouse
from imagelens.spec import CODE_VERSION, FORMAT_COLUMNS, STATISTIC_COLUMNS
from imagelens.streaming.runner import for_each_batch, create_empty_batch

STORE_TABLE = "arrival_metadata"
QUARANTINE_TABLE = "arrival_quarantine"

_METADATA_COLUMNS = (
    "arrival_id",
    *PROVENANCE_COLUMNS,
    "label",
    *FORMAT_COLUMNS,
    "status",
    "errors",
    "content_hash",
    *STATISTIC_COLUMNS,
    "code_version",
)


def ingest_arrivals(arrivals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append metadata for valid arrivals to the metadata table, and quarantine invalid ones with their pixels.

    Returns one record for every arrival ingested so far.
    """
    validated_df = with_dates(with_errors(arrivals))
    is_valid = col("errors").isNull()
    # Pixels of valid arrivals are dropped after profiling, so only those of invalid arrivals are shuffled.
    routed_df = validated_df.withColumns(
        {
            "pixels": when(is_valid, col("pixels")),
            "kept": when(~is_valid, col("pixels")),
        }
    )
    profiled_df = with_statistics(routed_df).withColumns(
        {
            "status": when(is_valid, "ok").otherwise("quarantined"),
            "content_hash": content_hash(),
            "code_version": lit(CODE_VERSION),
        }
    )
    deduplicated_df = deduplicate_arrivals(
        profiled_df.drop("pixels").withColumnRenamed("kept", "pixels")
    )
    metadata_table = warehouse.table(STORE_TABLE)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        batch_df = materialize(batch_df)
        if progress.batch > quarantine_table.progress.batch:
            quarantine_table.append(
                batch_df.filter(~is_valid).drop("content_hash", *STATISTIC_COLUMNS),
                progress=progress,
            )
        if progress.batch > metadata_table.progress.batch:
            metadata_df = repartition_for_write(
                batch_df.filter(is_valid).select(*_METADATA_COLUMNS), "arrival_id"
            )
            metadata_table.append(metadata_df, PARTITION_COLUMNS, progress)

    for_each_batch(
        deduplicated_df,
        warehouse,
        "ingest",
        write_batch,
        [metadata_table, quarantine_table],
    )
    stored_dfs = (
        table.read() for table in (metadata_table, quarantine_table) if table.exists
    )
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(
        union_by_name, stored_dfs, create_empty_batch(deduplicated_df)
    ).select(*_METADATA_COLUMNS)


def maintain_ledger(
    arrivals: DataFrame, initial: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge each micro-batch into the stored ledger, seeded from `initial`, and return the ledger.

    New image content is profiled before it is marked as processed. The ledger's journal detects
    redeliveries and replayed batches, so the stream is stateless and can restart with a new checkpoint.
    """
    ledger = StoredLedger(warehouse, initial)
    for_each_batch(
        arrivals,
        warehouse,
        "ledger",
        lambda batch_df, _: process_arrivals(batch_df, ledger, warehouse),
    )
    return ledger.read()
