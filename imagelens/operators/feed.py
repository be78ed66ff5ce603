"""Validate the hospital feed of individual images. Rows that share an `arrival_id` are the same delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, nullif, when

from imagelens.functions.identity import is_labelled
from imagelens.functions.pixels import content_hash, has_standard_format, pixel_defects
from imagelens.plans.parallelism import file_task_count

PROVENANCE_COLUMNS = (
    "source_uri",
    "hospital_id",
    "device_id",
    "patient_id",
    "study_date",
    "ingest_date",
)

# Feed metadata is partitioned on disk by these columns.
PARTITION_COLUMNS = ("hospital_id", "ingest_date")
_ROWS_PER_WRITER = 100_000


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep one row per `arrival_id`."""
    return arrivals.dropDuplicates(["arrival_id"])


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Range-partition stored rows by PARTITION_COLUMNS to limit small files, splitting large partitions by `key`."""
    return df.repartitionByRange(
        file_task_count(df, _ROWS_PER_WRITER), *PARTITION_COLUMNS, key
    )


def with_dates(arrivals: DataFrame) -> DataFrame:
    """Add `study_date` and `ingest_date`."""
    return arrivals.selectExpr(
        "*", "date(study_time) AS study_date", "date(arrived_at) AS ingest_date"
    )


def with_errors(arrivals: DataFrame) -> DataFrame:
    """Add `errors`: the comma-separated names of the failed validation rules, or null if all pass."""
    rules = {**pixel_defects(), "bad_label": ~is_labelled()}
    failed_rules = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return arrivals.withColumn("errors", nullif(failed_rules, lit("")))


def batch_validation(arrivals: DataFrame) -> DataFrame:
    """Validate each hospital's batch independently.

    The status is FAIL for unreadable images or invalid labels, and WARN for nonstandard formats or duplicates.
    """
    batch_key = ["batch_id", "hospital_id"]
    deliveries = arrivals.groupBy(
        *batch_key,
        "arrival_id",
        content_hash().alias("content_hash"),
        is_labelled().alias("labelled"),
        has_standard_format().alias("standard"),
    ).agg(expr("count(*) AS n_rows"))
    counts = deliveries.groupBy(*batch_key).agg(
        expr("count(*) AS n_arrivals"),
        expr("sum(n_rows - 1) AS n_redelivered"),
        expr("count_if(content_hash IS NULL) AS n_unreadable"),
        expr("count_if(NOT labelled) AS n_bad_label"),
        expr("count_if(content_hash IS NOT NULL AND NOT standard) AS n_nonstandard"),
        expr("count(content_hash) - count(DISTINCT content_hash) AS n_copies"),
    )
    status_expr = """CASE WHEN n_unreadable + n_bad_label > 0 THEN 'FAIL'
        WHEN n_nonstandard + n_copies > 0 THEN 'WARN' ELSE 'PASS' END"""
    return counts.withColumn("status", expr(status_expr))
