"""Build and validate metadata from archives, and export reports for the datasets that pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from imagelens.jobs.reports import export_reports
from imagelens.jobs.validation import (
    METADATA_TABLE,
    AuditResult,
    audit,
    store_metadata,
    validate,
)
from imagelens.operators import checks
from imagelens.operators.duplicates import duplicates_by_splits
from imagelens.operators.outliers import unusual_by_class
from imagelens.operators.profile import is_standard_profile, profile_images
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.archives import (
    summarize_archive_formats,
    discover_splits,
    inspect_archives,
    read_images,
)
from imagelens.sources.warehouse import Warehouse

REJECTED_TABLE = "rejected_archives"
GATE_TABLE = "validation_gate"

BY_DATASET = ("dataset",)


@dataclass(frozen=True)
class BuildResult:
    """Inspection, metadata and validation outputs of a build."""

    inspected: DataFrame
    metadata: DataFrame
    audit: AuditResult
    gate: DataFrame


def inspect_and_record_rejections(
    archives: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Inspect the archives and record those that cannot be loaded, with the rejection reason."""
    inspected = materialize(inspect_archives(archives))
    rejected = inspected.filter("problem IS NOT NULL").select(
        "dataset", "source_file", "problem"
    )
    warehouse.table(REJECTED_TABLE).replace(rejected)
    return inspected


def dry_run_validation(archives: DataFrame, split_sizes: DataFrame) -> DataFrame:
    """Return the validation gate result for each dataset without storing anything."""
    inspected = materialize(inspect_archives(archives))
    metadata = materialize(
        profile_images(read_images(archives, inspected), may_repeat=False)
    )
    audit_result = audit(
        metadata, summarize_archive_formats(inspected), split_sizes, BY_DATASET
    )
    return checks.validation_gate(discover_splits(inspected), audit_result.results)


def store_archive_metadata(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Profile the images in loadable archives and write the metadata table. Returns the inspected archives."""
    inspected = inspect_and_record_rejections(archives, warehouse)
    store_metadata(
        profile_images(read_images(archives, inspected), may_repeat=False),
        warehouse,
        BY_DATASET,
    )
    return inspected


def build_metadata(
    archives: DataFrame, split_sizes: DataFrame, warehouse: Warehouse
) -> BuildResult:
    """Overwrite the metadata, audit and gate tables. Rows and audit details of failing datasets are retained."""
    return _validate_stored_metadata(
        store_archive_metadata(archives, warehouse), split_sizes, warehouse
    )


def revalidate(
    archives: DataFrame, split_sizes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Validate the stored metadata, overwrite the audit, gate and review tables, and return the check results.

    Images are not profiled or hashed again. Archives are read only for array shapes, dtypes and finiteness.
    """
    if "dataset" not in warehouse.table(METADATA_TABLE).read().columns:
        raise FileNotFoundError(
            f"The metadata in {warehouse.folder} was not built from archives"
        )
    build = _validate_stored_metadata(
        inspect_and_record_rejections(archives, warehouse), split_sizes, warehouse
    )
    store_review_tables(build, get_passed_datasets(warehouse), warehouse)
    return build.audit.results.orderBy(*BY_DATASET, "position")


def store_review_tables(
    build: BuildResult, datasets: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the duplicate counts by splits and outlier counts by class, computed for each of `datasets`."""
    duplicate_groups = lookup(
        build.audit.duplicate_groups, datasets, BY_DATASET, "left_semi"
    )
    standard_metadata = lookup(
        build.metadata.filter(is_standard_profile()), datasets, BY_DATASET, "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("duplicates_by_splits").replace(
            duplicates_by_splits(duplicate_groups, BY_DATASET)
        ),
        lambda: warehouse.table("unusual_by_class").replace(
            unusual_by_class(standard_metadata, BY_DATASET)
        ),
    )


def get_passed_datasets(warehouse: Warehouse) -> DataFrame:
    """Return the datasets that passed validation in the latest build."""
    return materialize(
        warehouse.table(GATE_TABLE).read().filter("passed").select(*BY_DATASET)
    )


def build_and_export(
    archives: DataFrame, split_sizes: DataFrame, warehouse: Warehouse
) -> BuildResult:
    """Build the metadata, then export reports for the datasets that pass validation."""
    build = build_metadata(archives, split_sizes, warehouse)
    export_reports(warehouse, get_passed_datasets(warehouse))
    return build


def _validate_stored_metadata(
    inspected: DataFrame, split_sizes: DataFrame, warehouse: Warehouse
) -> BuildResult:
    audit_result = validate(
        summarize_archive_formats(inspected), split_sizes, warehouse, BY_DATASET
    )
    gate = warehouse.table(GATE_TABLE).replace(
        checks.validation_gate(discover_splits(inspected), audit_result.results)
    )
    return BuildResult(
        inspected, warehouse.table(METADATA_TABLE).read(), audit_result, gate
    )
