"""Batch and streaming queries that ingest the hospital feed."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.jobs import intake
from imagelens.jobs.ledger import StoredLedger
from imagelens.operators import feed, ledger
from imagelens.queries import inputs
from imagelens.sources.tables import read_table, table_path
from imagelens.streaming import ingest, monitors, scoring
from imagelens.streaming.runner import read_arrivals


def batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per hospital and upload batch."""
    return feed.batch_validation(read_table(spark, data_dir, "arrivals"))


def arrival_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each arrival and return the quarantined rows with their rule violations."""
    quarantined = intake.quarantine_arrivals(
        read_table(spark, data_dir, "arrivals"), inputs.create_scratch_warehouse(spark)
    )
    return quarantined.selectExpr(
        "arrival_id",
        "batch_id",
        "hospital_id",
        "source_uri",
        "bigint(length(pixels)) AS n_bytes",
        "errors",
    )


def arrival_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each arrival as new, a duplicate, a retry or having exhausted its retries."""
    return ledger.arrival_triage(
        *inputs.load_tables(spark, data_dir, "arrivals", "image_ledger")
    )


def failed_image_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each failed ledger entry against new arrivals and return the outcome."""
    return ledger.failed_image_retry(
        *inputs.load_tables(spark, data_dir, "image_ledger", "arrivals")
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert arrivals into a stored copy of the ledger and return the full updated ledger."""
    stored_ledger = StoredLedger(
        inputs.create_scratch_warehouse(spark),
        read_table(spark, data_dir, "image_ledger"),
    )
    stored_ledger.merge(read_table(spark, data_dir, "arrivals"))
    return stored_ledger.read()


def incremental_metadata_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append metadata for incoming content not yet marked processed in the ledger and return the new rows."""
    arrivals, ledger_entries = inputs.load_tables(
        spark, data_dir, "arrivals", "image_ledger"
    )
    return intake.append_new_metadata(
        arrivals, ledger_entries, inputs.create_scratch_warehouse(spark)
    )


def stale_metadata_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute metadata for ledger entries from older code versions and return one row per stale entry."""
    warehouse = inputs.create_scratch_warehouse(spark)
    stored_ledger = StoredLedger(warehouse, read_table(spark, data_dir, "image_ledger"))
    return intake.recompute_stale_metadata(
        stored_ledger, inputs.load_images(spark, data_dir), warehouse
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the metadata and quarantine tables and return the rows of both."""
    return ingest.ingest_arrivals(
        _read_feed(spark, data_dir), inputs.create_scratch_warehouse(spark)
    )


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into a stored copy of the ledger and return the final ledger."""
    initial_ledger = read_table(spark, data_dir, "image_ledger")
    return ingest.maintain_ledger(
        _read_feed(spark, data_dir),
        initial_ledger,
        inputs.create_scratch_warehouse(spark),
    )


def stream_hospital_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each hospital's weekly intensity, label rate and image size from the stream."""
    return monitors.track_weekly_drift(
        _read_feed(spark, data_dir), inputs.create_scratch_warehouse(spark)
    )


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming images that duplicate a known image with a different split or label."""
    return monitors.alert_on_duplicates(
        _read_feed(spark, data_dir),
        inputs.load_images(spark, data_dir),
        inputs.create_scratch_warehouse(spark),
    )


def stream_unusual_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming images that are brightness or contrast outliers relative to the collection."""
    return monitors.flag_unusual_arrivals(
        _read_feed(spark, data_dir),
        inputs.load_images(spark, data_dir),
        inputs.create_scratch_warehouse(spark),
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming image with the baseline model."""
    return scoring.score_arrivals(
        _read_feed(spark, data_dir),
        inputs.load_images(spark, data_dir),
        inputs.create_scratch_warehouse(spark),
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(data_dir, "arrivals"))
