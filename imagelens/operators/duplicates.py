"""Exact duplicate detection based on pixel bytes.

Hashes can be heavily skewed, for example by many copies of a blank frame, so groups are always reduced with
partial aggregation and joined back with `lookup`. Only `duplicate_images` and `cross_split_duplicates` collect
a group's ids, because their output requires it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, desc, expr

from imagelens.functions.identity import is_labelled
from imagelens.functions.pixels import content_hash, is_readable, pixel_sha1
from imagelens.operators.feed import deduplicate_arrivals
from imagelens.operators.profile import deduplicate_images
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import collect_sorted_distinct
from imagelens.spec import FORMAT_COLUMNS


def duplicate_groups(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per duplicated hash with `n_images`, a sorted `splits` array and `n_labels`."""
    groups = metadata.groupBy(*by, "pixel_sha1").agg(
        expr("count(*) AS n_images"),
        expr("sort_array(collect_set(split)) AS splits"),
        expr("bigint(size(collect_set(label))) AS n_labels"),
    )
    return groups.filter("n_images > 1")


def filter_cross_split_groups(groups: DataFrame) -> DataFrame:
    """Return the duplicate groups that leak across splits."""
    return groups.filter("size(splits) > 1")


def duplicate_summary(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count duplicate groups, their images, and the groups that span splits or have conflicting labels."""
    return groups.groupBy(*by).agg(
        expr("if(count(*) = 0, 'PASS', 'WARN') AS status"),
        expr("count(*) AS n_groups"),
        expr("coalesce(sum(n_images), 0) AS n_images"),
        expr("count_if(size(splits) > 1) AS n_cross_split"),
        expr("count_if(n_labels > 1) AS n_label_conflicts"),
    )


def duplicates_by_splits(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count duplicate groups and their images for each combination of splits."""
    combinations = groups.groupBy(*by, array_join("splits", ",").alias("splits"))
    return combinations.agg(
        expr("count(*) AS n_groups"), expr("sum(n_images) AS n_images")
    )


def duplicate_members(metadata: DataFrame) -> DataFrame:
    """Return every image with a duplicated pixel hash, along with its group size."""
    members = materialize(
        metadata.select("image_id", "split", "label", "source_file", "pixel_sha1")
    )
    group_sizes = (
        members.groupBy("pixel_sha1")
        .agg(expr("count(*) AS group_size"))
        .filter("group_size > 1")
    )
    return lookup(members, group_sizes, ["pixel_sha1"]).select(
        *members.columns, "group_size"
    )


def duplicate_images(
    metadata: DataFrame, groups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group in `groups`, with its image ids as a sorted, comma-separated string.

    If a group's ids exceed 2 GB, use `duplicate_members` instead, which returns one row per image.
    """
    key = [*by, "pixel_sha1"]
    groups = materialize(groups)
    members = materialize(
        lookup(metadata.select(*key, "image_id"), groups, key, "left_semi")
    )
    return (
        collect_sorted_distinct(members, key, "image_id", "image_ids")
        .join(groups, key)
        .selectExpr(
            *key,
            "n_images",
            "array_join(image_ids, ',') AS image_ids",
            "array_join(splits, ',') AS splits",
            "n_labels"
        )
    )


def sort_by_group_size(duplicates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort the output of `duplicate_images` for reporting, largest group first."""
    return duplicates.orderBy(*by, desc("n_images"), "image_ids")


def cross_split_duplicates(metadata: DataFrame, groups: DataFrame) -> DataFrame:
    """List the duplicate groups that span splits and flag label conflicts."""
    duplicates = duplicate_images(metadata, filter_cross_split_groups(groups)).drop(
        "n_images"
    )
    return duplicates.withColumn("label_conflict", expr("n_labels > 1")).orderBy(
        "image_ids"
    )


def verify_duplicates(
    images: DataFrame, groups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare pixel bytes and formats within each group and count the distinct variants that share its hash.

    Rows are deduplicated map-side, so each task shuffles only one copy of the pixels per variant.
    """
    key = [*by, "pixel_sha1"]
    hashed = images.select(
        *by, pixel_sha1().alias("pixel_sha1"), *FORMAT_COLUMNS, "pixels"
    )
    variants = lookup(
        hashed, groups.select(*key, "n_images"), key, wide=True
    ).distinct()
    variant_counts = variants.groupBy(*key, "n_images").agg(
        expr("count(*) AS n_variants")
    )
    return variant_counts.withColumn("identical", expr("n_variants = 1"))


def label_conflicts(images: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Build the relabelling queue: content hashes with conflicting labels across stored images and arrivals."""

    def hash_labelled_images(df: DataFrame) -> DataFrame:
        return df.filter(is_labelled() & is_readable()).withColumn(
            "content_hash", content_hash()
        )

    columns = ("content_hash", "label", "hospital_id")
    stored = deduplicate_images(hash_labelled_images(images)).selectExpr(
        *columns, "false AS arrived"
    )
    incoming = deduplicate_arrivals(hash_labelled_images(arrivals)).selectExpr(
        *columns, "true AS arrived"
    )
    label_counts = (
        stored.unionByName(incoming)
        .groupBy("content_hash")
        .agg(
            expr("count_if(label = 0) AS n_normal"),
            expr("count_if(label = 1) AS n_pneumonia"),
            expr("count_if(arrived) AS n_arrivals"),
            expr("count(DISTINCT hospital_id) AS n_hospitals"),
        )
    )
    majority_label = expr(
        "CASE WHEN n_normal > n_pneumonia THEN 0 WHEN n_pneumonia > n_normal THEN 1 END"
    )
    return label_counts.filter("n_normal > 0 AND n_pneumonia > 0").withColumn(
        "majority_label", majority_label
    )
