"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.modeling.features import labelled_examples
from imagelens.operators.profile import profile_images, profile_standard_images
from imagelens.operators.roc import usable_scores
from imagelens.plans.lineage import new_scratch_path
from imagelens.sources.tables import read_table
from imagelens.sources.warehouse import Warehouse


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load the named input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection's raw `images` table."""
    return read_table(spark, data_dir, "images")


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and profile every image in the collection."""
    return profile_images(load_images(spark, data_dir))


def load_standard_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and profile every standard image in the collection."""
    return profile_standard_images(load_images(spark, data_dir))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows of the labelled standard images."""
    return labelled_examples(load_images(spark, data_dir))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid scores from external classifiers."""
    return usable_scores(read_table(spark, data_dir, "scores"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
