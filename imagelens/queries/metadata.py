"""Queries that profile the collection and write and read its metadata."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from imagelens.jobs import reports, validation
from imagelens.operators import profile, retrieval
from imagelens.operators.classes import COMPARED_STATISTICS
from imagelens.queries import inputs
from imagelens.sources.tables import read_collection_split_sizes


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and read back each image's identifiers, class, dimensions, intensity statistics and hash."""
    return validation.store_metadata(
        inputs.load_profiles(spark, data_dir), inputs.create_scratch_warehouse(spark)
    )


def metadata_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required metadata columns with a row number ordered by split and index."""
    return profile.metadata_listing(inputs.load_profiles(spark, data_dir))


def intensity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot five statistics of each standard image to long format."""
    id_cols = ["image_id", "split", "label_name"]
    return profile.intensity_long(
        inputs.load_standard_profiles(spark, data_dir), id_cols, COMPARED_STATISTICS
    )


def lookup_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pixel data for each review request."""
    return retrieval.lookup_pixels(
        *inputs.load_tables(spark, data_dir, "review_requests", "images")
    )


def run_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the metadata and run the bundled SQL report that counts images by split and class."""
    warehouse = inputs.create_scratch_warehouse(spark)
    validation.store_metadata(inputs.load_profiles(spark, data_dir), warehouse)
    with resources.as_file(
        resources.files("imagelens.jobs") / "split_label_counts.sql"
    ) as query_file:
        return reports.run_sql(warehouse, str(query_file))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and validate the metadata, export the six CSV reports and return each report's header and row count."""
    warehouse = inputs.create_scratch_warehouse(spark)
    validation.validate_collection(
        inputs.load_images(spark, data_dir),
        read_collection_split_sizes(spark, data_dir),
        warehouse,
    )
    return reports.build_report_inventory(
        warehouse, list(reports.export_reports(warehouse))
    )
