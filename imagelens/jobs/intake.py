"""Batch jobs that ingest the hospital feed and keep its metadata up to date."""

from pyspark.sql import DataFrame

from imagelens.jobs.ledger import StoredLedger
from imagelens.operators.feed import (
    PARTITION_COLUMNS,
    PROVENANCE_COLUMNS,
    deduplicate_arrivals,
    repartition_for_write,
    with_errors,
)
from imagelens.operators.ledger import (
    CONTENT_COLUMNS,
    new_content_metadata,
    recomputed_metadata,
    terminal_hashes,
)
from imagelens.plans.joins import deduplicate_by_key
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.tables import create_literal_df
from imagelens.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_arrivals"
QUARANTINE_TABLE = "quarantined_arrivals"
CONTENT_TABLE = "content_metadata"

_PROVENANCE_SCHEMA = (
    "content_hash string, n_arrivals bigint, source_uri string, hospital_id bigint, device_id bigint, "
    "patient_id bigint, study_date date, ingest_date date"
)


def quarantine_arrivals(arrivals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route arrivals, with all columns, to the accepted or quarantine table and return the quarantined rows."""
    valid_arrivals = (
        with_errors(deduplicate_by_key(arrivals, ["arrival_id"]))
        .filter("errors IS NULL")
        .drop("errors")
    )
    invalid_arrivals = deduplicate_arrivals(
        with_errors(arrivals).filter("errors IS NOT NULL")
    )
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(ACCEPTED_TABLE).replace(valid_arrivals),
        lambda: warehouse.table(QUARANTINE_TABLE).replace(invalid_arrivals),
    )
    return quarantined


def append_new_metadata(
    arrivals: DataFrame, ledger: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append and return metadata for content hashes that are neither terminal in the ledger nor already stored."""
    content_table = warehouse.table(CONTENT_TABLE)
    known_hashes = terminal_hashes(ledger)
    if content_table.exists:
        known_hashes = known_hashes.unionByName(
            content_table.read().select("content_hash")
        )
    new_metadata = materialize(new_content_metadata(arrivals, known_hashes))
    content_table.append(
        repartition_for_write(new_metadata, "content_hash"), PARTITION_COLUMNS
    )
    return new_metadata


def process_arrivals(
    arrivals: DataFrame, ledger: StoredLedger, warehouse: Warehouse
) -> DataFrame:
    """Append and return metadata for new content, marking it as processed in the ledger only after the write."""
    appended = append_new_metadata(arrivals, ledger.read(), warehouse)
    ledger.merge(arrivals)
    return appended


def recompute_stale_metadata(
    ledger: StoredLedger, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute and upsert metadata produced by older code versions, and return one row per stale entry.

    Stored rows keep their provenance. The ledger is updated last, so an interrupted run leaves its entries
    stale and the next run retries them.
    """
    content_table = warehouse.table(CONTENT_TABLE)
    results = materialize(recomputed_metadata(ledger.read(), images))
    recomputed = results.filter("recomputed")
    provenance = (
        content_table.read()
        if content_table.exists
        else create_literal_df(warehouse.spark, [], _PROVENANCE_SCHEMA)
    )
    provenance = provenance.select("content_hash", "n_arrivals", *PROVENANCE_COLUMNS)
    updates = recomputed.withColumnRenamed("ledger_key", "content_hash").join(
        provenance, "content_hash", "left"
    )
    updates = repartition_for_write(
        materialize(updates.select(*CONTENT_COLUMNS)), "content_hash"
    )
    content_table.upsert(updates, ["content_hash"], PARTITION_COLUMNS)
    ledger.mark_current(recomputed.select("ledger_key"))
    return results
