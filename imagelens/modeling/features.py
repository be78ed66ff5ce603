"""Features and class weights for the classifier.

Rows are deduplicated while images are still compact bytes, before they are expanded to numeric arrays.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, struct

from imagelens.functions.identity import is_labelled
from imagelens.functions.matrices import SCALED_PIXEL_FIELDS, map_features
from imagelens.functions.pixels import is_standard
from imagelens.modeling.scaling import first_feature_vector, fit_scaler
from imagelens.operators.leakage import drop_overlap
from imagelens.operators.profile import (
    deduplicate_images,
    deduplicate_pixel_rows,
    profile_images,
)
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.spec import CLASS_NAMES, MODEL_SPLITS

# Global statistics used instead of the pixels in the shortcut ablation, in feature order.
STAT_FEATURES = (
    "mean_intensity",
    "std_intensity",
    "min_intensity",
    "max_intensity",
    "median_intensity",
)


def labelled_examples(images: DataFrame) -> DataFrame:
    """Return the rows usable for training and evaluation: standard images with a valid label."""
    return images.filter(is_standard() & is_labelled())


def select_splits(examples: DataFrame, *splits: str) -> DataFrame:
    """Return the deduplicated examples in the given splits, including their pixels."""
    return deduplicate_pixel_rows(examples.filter(col("split").isin(*splits)))


def pixel_features(examples: DataFrame) -> DataFrame:
    """Return the pixels of the modelling splits as float32 vectors scaled to [0, 1]."""
    features = map_features("pixels", lambda block: block.astype(np.float32), "float")
    return select_splits(examples, *MODEL_SPLITS).select(
        "image_id", "split", "label", features.alias("features")
    )


def standardize_features(examples: DataFrame) -> DataFrame:
    """Standardise the pixels of the modelling splits with a scaler fitted on the train split only.

    Returns no rows if the train split is empty.
    """
    rows = select_splits(examples, *MODEL_SPLITS)
    origin = first_feature_vector(examples.filter("split = 'train'"), "pixels")
    if origin is None:
        return rows.limit(0).selectExpr(
            "image_id", "split", "label", "cast(NULL AS array<double>) AS features"
        )
    scaler = fit_scaler(rows.filter("split = 'train'"), "pixels", origin)
    return rows.select(
        "image_id",
        "split",
        "label",
        map_features("pixels", scaler.standardize).alias("features"),
    )


def stat_features(examples: DataFrame) -> DataFrame:
    """Return the unscaled STAT_FEATURES of the modelling splits, excluding val images that duplicate train images."""
    profiles = profile_images(examples.filter(col("split").isin(*MODEL_SPLITS)))
    rows = materialize(
        profiles.select(
            "image_id",
            "split",
            "label",
            array(*STAT_FEATURES).alias("features"),
            "pixel_sha1",
        )
    )
    val = drop_overlap(
        rows.filter("split = 'val'"), rows.filter("split = 'train'"), "pixel_sha1"
    )
    return rows.filter("split != 'val'").unionByName(val).drop("pixel_sha1")


def class_weights(examples: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute `balancing_weights` for the deduplicated train split."""
    return balancing_weights(
        deduplicate_images(examples.filter("split = 'train'")), group_columns
    )


def balancing_weights(train: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute per-label weights that balance the classes in each group while preserving its total weight.

    `balanced` indicates whether the group contains every class, since weighting cannot make up for a missing one.
    """
    count_entries = ", ".join(
        f"{label}, count_if(label = {label})" for label in CLASS_NAMES
    )
    class_counts = train.groupBy(*group_columns).agg(
        expr(f"map_filter(map({count_entries}), (code, n) -> n > 0) AS sizes"),
        expr("count(*) AS total"),
    )
    return class_counts.selectExpr(
        "*", "explode(sizes) AS (label, n_images)"
    ).selectExpr(
        *group_columns,
        "label",
        "n_images",
        "n_images / total AS class_share",
        "total / (size(sizes) * n_images) AS weight",
        f"size(sizes) = {len(CLASS_NAMES)} AS balanced",
    )


def hospital_standardized_intensity(images: DataFrame) -> DataFrame:
    """Standardise each standard image by the pooled pixel mean and SD of its hospital's train images."""
    standard_images = images.filter(is_standard())
    rows = deduplicate_pixel_rows(standard_images).select(
        "image_id", "hospital_id", "pixels"
    )
    rows_with_scale = with_hospital_scale(
        rows, profile_images(standard_images.filter("split = 'train'"))
    )
    standardized = map_features(
        struct(*SCALED_PIXEL_FIELDS), lambda block: block.astype(np.float32), "float"
    )
    return rows_with_scale.withColumn("standardized", standardized).drop("pixels")


def with_hospital_scale(rows: DataFrame, train_profiles: DataFrame) -> DataFrame:
    """Add `source_mean` and `source_sd`, pooled over the pixels of the hospital's train images.

    Rows whose hospital is unknown or has no train images use the statistics of the whole train split and are flagged
    with `fallback`. Returns no rows if the train split is empty.
    """
    # All images have the same size, so the pooled variance is the mean variance plus the variance of the means.
    variance_of_means = (
        "if(min(mean_intensity) = max(mean_intensity), 0, var_pop(mean_intensity))"
    )
    pooled_stats = materialize(
        train_profiles.rollup("hospital_id").agg(
            expr("grouping(hospital_id) = 1 AS overall"),
            expr("avg(mean_intensity) AS mean"),
            expr(
                f"sqrt(avg(std_intensity * std_intensity) + {variance_of_means}) AS sd"
            ),
        )
    )
    joined = lookup(
        rows,
        pooled_stats.filter("overall").selectExpr(
            "mean AS overall_mean", "sd AS overall_sd"
        ),
        [],
    )
    return lookup(joined, pooled_stats, ["hospital_id"], "left").selectExpr(
        *rows.columns,
        "mean IS NULL AS fallback",
        "coalesce(mean, overall_mean) AS source_mean",
        "coalesce(sd, overall_sd) AS source_sd",
    )
