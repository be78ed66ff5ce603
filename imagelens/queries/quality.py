"""Data-quality queries over the collection."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.functions.identity import image_id
from imagelens.jobs import validation
from imagelens.operators import checks, outliers
from imagelens.queries import inputs
from imagelens.sources.tables import read_collection_split_sizes


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image IDs that appear in more than one row."""
    images = inputs.load_images(spark, data_dir).withColumn("image_id", image_id())
    return checks.key_violations(images, ["image_id", "source_file"]).selectExpr(
        "*", "n_rows - 1 AS n_extra"
    )


def check_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's image count with its published size."""
    return checks.check_split_counts(
        inputs.load_profiles(spark, data_dir),
        read_collection_split_sizes(spark, data_dir),
    )


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each split contains both classes and no other labels."""
    return checks.check_labels(inputs.load_profiles(spark, data_dir))


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image shapes per file and split and check them against the standard shape."""
    return checks.check_dimensions(
        checks.image_formats(inputs.load_images(spark, data_dir))
    )


def check_missing_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule for missing and invalid values."""
    return checks.check_missing_invalid(
        inputs.load_profiles(spark, data_dir),
        checks.image_formats(inputs.load_images(spark, data_dir)),
    )


def low_variance_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images with contrast below the lower IQR fence, lowest contrast first."""
    return outliers.low_variance_images(inputs.load_profiles(spark, data_dir)).orderBy(
        "std_intensity", "image_id"
    )


def lowest_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten low-variance images with the lowest contrast."""
    return outliers.lowest_variance(
        outliers.low_variance_images(inputs.load_profiles(spark, data_dir))
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the metadata, run the six checks, store their detailed results and return one row per check."""
    split_sizes = read_collection_split_sizes(spark, data_dir)
    return validation.validate_collection(
        inputs.load_images(spark, data_dir),
        split_sizes,
        inputs.create_scratch_warehouse(spark),
    )
