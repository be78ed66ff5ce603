"""Queries over delivered archives."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.jobs import build, landing, study
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import new_scratch_path
from imagelens.queries import inputs
from imagelens.sources import archives
from imagelens.sources.archive_folder import repartition_listing, write_archives
from imagelens.sources.tables import read_table


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify delivered archives against the published MD5 checksums without landing them."""
    return landing.verify_checksums(
        *inputs.load_tables(spark, data_dir, "archive_files", "checksums")
    )


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archives that match a published MD5 checksum and return the status of every file."""
    input_tables = inputs.load_tables(spark, data_dir, "archive_files", "checksums")
    return landing.land_archives(
        *input_tables, inputs.create_scratch_warehouse(spark)
    ).drop("dataset")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the arrays in each intact archive with their shape, dtype and whether their values are finite."""
    return archives.build_archive_manifest(
        archives.inspect_archives(read_table(spark, data_dir, "archive_files"))
    )


def discover_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's splits and image count, or the reason it cannot be loaded."""
    return archives.discover_splits(
        archives.inspect_archives(read_table(spark, data_dir, "archive_files"))
    )


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image in the loadable archives, with its label and pixels."""
    files = _unpack_archives(spark, data_dir)
    return archives.read_images(
        files,
        build.inspect_and_record_rejections(
            files, inputs.create_scratch_warehouse(spark)
        ),
    )


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's six validation statuses and whether it is eligible for export."""
    return build.dry_run_validation(
        *inputs.load_tables(spark, data_dir, "archive_files", "split_sizes")
    )


def metadata_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and export metadata, then return the stored rows with their dataset's `exported` flag."""
    split_sizes = read_table(spark, data_dir, "split_sizes")
    result = build.build_and_export(
        _unpack_archives(spark, data_dir),
        split_sizes,
        inputs.create_scratch_warehouse(spark),
    )
    return lookup(
        result.metadata,
        result.gate.selectExpr("dataset", "passed AS exported"),
        build.BY_DATASET,
    )


def warehouse_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store archive metadata, revalidate each dataset from the stored table alone and return the six check results."""
    archive_files, split_sizes = inputs.load_tables(
        spark, data_dir, "archive_files", "split_sizes"
    )
    warehouse = inputs.create_scratch_warehouse(spark)
    build.store_archive_metadata(archive_files, warehouse)
    return build.revalidate(archive_files, split_sizes, warehouse)


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end and return each dataset's outcome and key metrics."""
    input_tables = inputs.load_tables(
        spark, data_dir, "archive_files", "checksums", "split_sizes"
    )
    return study.run_study(*input_tables, inputs.create_scratch_warehouse(spark))


def _unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `archive_files` rows as files in a scratch directory so tasks can open any archive by path."""
    scratch_dir = new_scratch_path(spark, "delivery")
    archive_files = read_table(spark, data_dir, "archive_files")
    return repartition_listing(
        write_archives(archive_files, f"{scratch_dir}/files", f"{scratch_dir}/staging")
    )
