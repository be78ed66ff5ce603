"""Queries on duplicate images and leakage between splits."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.operators import duplicates, leakage, near_duplicates
from imagelens.plans.lineage import materialize
from imagelens.queries import inputs
from imagelens.sources.tables import read_table


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact-duplicate groups and how many of them span splits or have conflicting labels."""
    return duplicates.duplicate_summary(_load_duplicate_groups(spark, data_dir))


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exact-duplicate group with its members, splits and label count, largest first."""
    hashes = _load_image_hashes(spark, data_dir)
    return duplicates.sort_by_group_size(
        duplicates.duplicate_images(hashes, duplicates.duplicate_groups(hashes))
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every image with duplicated pixel data, including first occurrences."""
    return duplicates.duplicate_members(inputs.load_profiles(spark, data_dir))


def duplicates_by_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate groups and their images for each combination of splits."""
    return duplicates.duplicates_by_splits(_load_duplicate_groups(spark, data_dir))


def cross_split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-duplicate groups that span multiple splits."""
    hashes = _load_image_hashes(spark, data_dir)
    return duplicates.cross_split_duplicates(
        hashes, duplicates.duplicate_groups(hashes)
    )


def verify_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether images that share a hash across splits have identical bytes and format."""
    return duplicates.verify_duplicates(
        inputs.load_images(spark, data_dir),
        duplicates.filter_cross_split_groups(_load_duplicate_groups(spark, data_dir)),
    )


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (re-encoded, shifted, cropped or resized) across the collection and later exports."""
    return near_duplicates.near_duplicate_images(
        _load_images_and_exports(spark, data_dir)
    )


def export_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which later exports can be added to their split and which duplicate or leak an X-ray.

    Both exact duplicates and near-duplicates are detected.
    """
    return near_duplicates.screen_exports(_load_images_and_exports(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical images with conflicting labels in the collection or the feed."""
    return duplicates.label_conflicts(
        *inputs.load_tables(spark, data_dir, "images", "arrivals")
    )


def drop_leaked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection without validation images that also appear in the training set."""
    return leakage.drop_leaked(inputs.load_profiles(spark, data_dir))


def patient_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with images in more than one split."""
    return leakage.patient_leakage(inputs.load_profiles(spark, data_dir))


def leakage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image to a connected component of images linked by shared patients or identical pixels."""
    return leakage.leakage_groups(inputs.load_profiles(spark, data_dir))


def patient_grouped_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign splits so no patient or duplicate group spans them, holding out reserved hospitals entirely."""
    return leakage.patient_grouped_splits(
        inputs.load_profiles(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )


def _load_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_groups(inputs.load_profiles(spark, data_dir))


def _load_image_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        inputs.load_profiles(spark, data_dir).select(
            "image_id", "split", "label", "pixel_sha1"
        )
    )


def _load_images_and_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.union_images_and_exports(
        *inputs.load_tables(spark, data_dir, "images", "exported_images")
    )
