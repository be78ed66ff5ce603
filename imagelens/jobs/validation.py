"""Store and validate the metadata table, and persist the supporting audit tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from imagelens.operators import checks, duplicates
from imagelens.operators.outliers import low_variance_images
from imagelens.operators.profile import METADATA_COLUMNS, profile_images
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.warehouse import Warehouse

METADATA_TABLE = "image_metadata"
RESULTS_TABLE = "validation_results"
LOW_VARIANCE_TABLE = "low_variance_images"
DUPLICATES_TABLE = "duplicate_images"


@dataclass(frozen=True)
class AuditResult:
    """Results of the six validation checks, with details for the low-variance and duplicate warnings."""

    results: DataFrame
    low_variance: DataFrame
    duplicate_groups: DataFrame


def store_metadata(
    profiles: DataFrame, warehouse: Warehouse, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the metadata table and read it back. Duplicate or null IDs leave the existing table unchanged."""
    return warehouse.table(METADATA_TABLE).replace(
        profiles.select(*group_cols, *METADATA_COLUMNS),
        check=lambda df: checks.require_primary_key(df, [*group_cols, "image_id"]),
    )


def audit(
    metadata: DataFrame,
    formats: DataFrame,
    split_sizes: DataFrame,
    group_cols: Sequence[str] = (),
) -> AuditResult:
    """Run the six validation checks on stored or materialized metadata."""
    formats, low_variance, duplicate_groups = run_concurrently(
        metadata.sparkSession,
        lambda: materialize(formats),
        lambda: low_variance_images(metadata, group_cols),
        lambda: materialize(duplicates.duplicate_groups(metadata, group_cols)),
    )
    return AuditResult(
        checks.validation_results(
            metadata, formats, split_sizes, low_variance, duplicate_groups, group_cols
        ),
        low_variance,
        duplicate_groups,
    )


def validate(
    formats: DataFrame,
    split_sizes: DataFrame,
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
) -> AuditResult:
    """Audit the stored metadata and overwrite the three audit tables, whether or not the checks pass."""
    metadata = warehouse.table(METADATA_TABLE).read()
    audit_result = audit(metadata, formats, split_sizes, group_cols)
    results, low_variance, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RESULTS_TABLE).replace(audit_result.results),
        lambda: warehouse.table(LOW_VARIANCE_TABLE).replace(audit_result.low_variance),
        lambda: warehouse.table(DUPLICATES_TABLE).replace(
            duplicates.duplicate_images(
                metadata, audit_result.duplicate_groups, group_cols
            )
        ),
    )
    return AuditResult(results, low_variance, audit_result.duplicate_groups)


def validate_collection(
    images: DataFrame,
    split_sizes: DataFrame,
    warehouse: Warehouse,
    use_stored_metadata: bool = False,
) -> DataFrame:
    """Store and validate the metadata for `images`, and return the six check results in order.

    If `use_stored_metadata` is set, validate the existing metadata without profiling the images again.
    """
    if not use_stored_metadata:
        store_metadata(profile_images(images), warehouse)
    return validate(
        checks.image_formats(images), split_sizes, warehouse
    ).results.orderBy("position")
