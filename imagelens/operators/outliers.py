"""Detect brightness and contrast outliers, and select typical images for comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
    try_divide,
)

from imagelens.functions.identity import ordinal_position
from imagelens.operators.profile import intensity_long
from imagelens.operators.retrieval import with_pixels
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import top_n_per_group, with_rank
from imagelens.plans.quantiles import exact_quantiles
from imagelens.spec import BRIGHTNESS_AND_CONTRAST, CLASS_NAMES, IMAGE_KEY, UNKNOWN

# Tukey's lower fence lies this many interquartile ranges below the first quartile.
IQR_MULTIPLIER = 1.5

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SD = 1.4826

# An image is an outlier if its absolute robust z-score is strictly greater than this.
Z_CUTOFF = 3.5

# Maps each outlier reason to its (z-score column, sign), in display order.
REASONS = {
    "very dark": ("z_mean", -1),
    "very bright": ("z_mean", 1),
    "very low contrast": ("z_std", -1),
    "very high contrast": ("z_std", 1),
}

IMAGES_PER_PANEL = 4


def low_variance_images(
    metadata: DataFrame, by: Sequence[str] = (), multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return readable images with contrast strictly below Tukey's lower fence, which is added as `threshold`."""
    images = materialize(
        metadata.select(*by, "image_id", "split", "label", *BRIGHTNESS_AND_CONTRAST)
    )
    quartiles = exact_quantiles(images, by, "std_intensity", {"q1": 0.25, "q3": 0.75})
    fences = quartiles.selectExpr(*by, f"q1 - {multiplier}D * (q3 - q1) AS threshold")
    return lookup(images, fences, by).filter("std_intensity < threshold")


def lowest_variance(low_variance: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` low-variance images, ranked by ascending contrast."""
    return top_n_per_group(
        low_variance, [], ["std_intensity", "image_id"], limit
    ).select("rank", *low_variance.columns)


def robust_scale(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median and MAD of brightness and contrast, as `<statistic>_median` and `<statistic>_mad`.

    `metadata` is read several times, so it should be stored or materialized.
    """
    medians = _medians(metadata, by, "median")
    deviations = lookup(metadata, medians, by).selectExpr(
        *medians.columns,
        *(f"abs({name} - {name}_median) AS {name}" for name in BRIGHTNESS_AND_CONTRAST),
    )
    return _medians(deviations, medians.columns, "mad")


def with_robust_z(df: DataFrame, scale: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `z_mean` and `z_std` using the statistics from `robust_scale`. A z-score is null where its MAD is 0."""
    z_mean, z_std = (
        f"try_divide({statistic} - {statistic}_median, {MAD_TO_SD}D * {statistic}_mad)"
        for statistic in BRIGHTNESS_AND_CONTRAST
    )
    joined = lookup(df, scale, by, "left")
    return joined.selectExpr(*df.columns, f"{z_mean} AS z_mean", f"{z_std} AS z_std")


def robust_z_scores(
    metadata: DataFrame, extra_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `extra_cols`, brightness, contrast and robust z-scores based on the input's own median and MAD."""
    images = materialize(metadata.select(*by, *extra_cols, *BRIGHTNESS_AND_CONTRAST))
    return with_robust_z(images, robust_scale(images, by), by)


def is_unusual(cutoff: float = Z_CUTOFF) -> Column:
    """Return whether either absolute z-score exceeds `cutoff`. The result is never null."""
    return expr(f"coalesce(greatest(abs(z_mean), abs(z_std)) > {cutoff}D, false)")


def flag_reasons(z_scores: DataFrame, cutoff: float = Z_CUTOFF) -> DataFrame:
    """Return one row per outlier image and `reason`, with the `robust_z` that triggered it."""
    stack_args = ", ".join(
        f"'{reason}', {z_col}, {sign}" for reason, (z_col, sign) in REASONS.items()
    )
    unpivoted = z_scores.filter(is_unusual(cutoff)).selectExpr(
        "*", f"stack({len(REASONS)}, {stack_args}) AS (reason, robust_z, side)"
    )
    return unpivoted.filter(f"side * robust_z > {cutoff}D").drop(
        "side", "z_mean", "z_std"
    )


def unusual_images(
    metadata: DataFrame, by: Sequence[str] = (), cutoff: float = Z_CUTOFF
) -> DataFrame:
    """Return outliers with rounded statistics, ranked within each reason by descending absolute z-score."""
    id_cols = ["image_id", *IMAGE_KEY, "label_name"]
    detail_cols = ["min_intensity", "max_intensity", "pixel_sha1"]
    flagged = flag_reasons(
        robust_z_scores(metadata, [*id_cols, *detail_cols], by), cutoff
    )
    ranked = with_rank(
        flagged, [*by, "reason"], [-F.abs("robust_z"), "image_id"], "rank_in_reason"
    )
    return ranked.selectExpr(
        *by,
        "reason",
        *id_cols,
        *_rounded_statistic_exprs(),
        *detail_cols,
        "round(robust_z, 2) AS robust_z",
        "rank_in_reason",
    )


def unusual_share(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the outlier count, total image count and outlier share per group."""
    counts = (
        robust_z_scores(metadata, [], by)
        .groupBy(*by)
        .agg(count_if(is_unusual()).alias("n_unusual"), expr("count(*) AS n_images"))
    )
    return counts.withColumn("share", try_divide("n_unusual", "n_images"))


def unusual_by_class(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count outliers, pivoted to one row per reason and one column per class."""
    flagged = flag_reasons(robust_z_scores(metadata, ["label_name"], by))
    agg_exprs = (
        expr(f"count_if(label_name = '{name}')").alias(name)
        for name in (*CLASS_NAMES.values(), UNKNOWN)
    )
    return flagged.groupBy(*by, "reason").agg(*agg_exprs)


def typical_images(
    metadata: DataFrame,
    images: DataFrame,
    by: Sequence[str] = (),
    limit: int = IMAGES_PER_PANEL,
) -> DataFrame:
    """Return the images closest to the median brightness and contrast by L1 distance, with their pixels."""
    id_cols = ["image_id", *IMAGE_KEY, "label_name"]
    profiles = materialize(metadata.select(*by, *id_cols, *BRIGHTNESS_AND_CONTRAST))
    distance_expr = " + ".join(
        f"abs({statistic} - {statistic}_median)"
        for statistic in BRIGHTNESS_AND_CONTRAST
    )
    distances = lookup(profiles, _medians(profiles, by, "median"), by).withColumn(
        "distance", expr(distance_expr)
    )
    nearest = top_n_per_group(distances, by, ["distance", "image_id"], limit)
    return with_pixels(
        nearest.selectExpr(*by, "rank", *id_cols, *_rounded_statistic_exprs()),
        images,
        by,
    )


def outlier_exemplars(
    outliers: DataFrame,
    images: DataFrame,
    by: Sequence[str] = (),
    limit: int = IMAGES_PER_PANEL,
) -> DataFrame:
    """Return up to `limit` of the most extreme `unusual_images` per reason, with pixels, deduplicated by pixel hash.

    Each earlier reason selects at most `limit` hashes, so a bounded candidate list per reason gives an exact result.
    """
    outliers = materialize(outliers)
    group_cols = [*by, "reason"]
    hash_ranks = outliers.groupBy(*group_cols, "pixel_sha1").agg(
        F.min("rank_in_reason").alias("rank_in_reason")
    )
    top_candidates = top_n_per_group(
        hash_ranks, group_cols, ["rank_in_reason"], limit * len(REASONS)
    )
    candidate = struct(
        ordinal_position("reason", list(REASONS)),
        "rank_in_reason",
        "reason",
        "pixel_sha1",
    )
    sorted_candidates = top_candidates.groupBy(*by).agg(
        sort_array(collect_list(candidate)).alias("queue")
    )
    greedy_select_expr = f"""aggregate(queue, slice(queue, 1, 0), (picks, next) -> if(
        array_contains(picks.pixel_sha1, next.pixel_sha1)
            OR size(filter(picks, pick -> pick.reason = next.reason)) = {limit},
        picks,
        array_append(picks, next)))"""
    selected = sorted_candidates.select(*by, inline(expr(greedy_select_expr))).select(
        *group_cols, "rank_in_reason"
    )
    ranked = top_n_per_group(
        selected, group_cols, ["rank_in_reason"], limit
    ).withColumnRenamed("rank", "pick")
    exemplars = ranked.join(
        outliers.groupBy(*group_cols).agg(expr("count(*) AS n_flagged")), group_cols
    )
    return with_pixels(
        outliers.join(exemplars, [*group_cols, "rank_in_reason"]), images, by
    ).select(
        *group_cols,
        "pick",
        "n_flagged",
        "image_id",
        "label_name",
        *BRIGHTNESS_AND_CONTRAST,
        "robust_z",
        "rank_in_reason",
        "pixel_sha1",
        "pixels",
    )


def _medians(df: DataFrame, by: Sequence[str], suffix: str) -> DataFrame:
    unpivoted = intensity_long(df, by, BRIGHTNESS_AND_CONTRAST)
    medians = exact_quantiles(unpivoted, [*by, "statistic"], "value", {"median": 0.5})
    return medians.groupBy(*by).agg(
        *(
            expr(
                f"max(median) FILTER (WHERE statistic = '{statistic}') AS {statistic}_{suffix}"
            )
            for statistic in BRIGHTNESS_AND_CONTRAST
        )
    )


def _rounded_statistic_exprs() -> list[str]:
    return [
        f"round({statistic}, 1) AS {statistic}" for statistic in BRIGHTNESS_AND_CONTRAST
    ]
