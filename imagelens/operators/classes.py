"""Class balance and per-class intensity statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit

from imagelens.functions.identity import is_labelled, ordinal_position
from imagelens.operators.profile import intensity_long
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.quantiles import QUARTILES, exact_quantiles
from imagelens.spec import BRIGHTNESS_AND_CONTRAST, MODEL_SPLITS, TOTAL

# Statistics whose distributions are compared across classes, in report order.
COMPARED_STATISTICS = (
    "mean_intensity",
    "std_intensity",
    "median_intensity",
    "min_intensity",
    "max_intensity",
)

HISTOGRAM_BINS = 39


def split_summary(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the pneumonia percentage per split and overall."""
    counts = _aggregate_by_split_and_total(
        metadata,
        by,
        expr("count(*) AS total_images"),
        expr("count_if(label = 0) AS normal_images"),
        expr("count_if(label = 1) AS pneumonia_images"),
    )
    summary = counts.withColumn(
        "pct_pneumonia", expr("round(100D * pneumonia_images / total_images, 2)")
    )
    return summary.orderBy(*by, *_split_order())


def intensity_by_class(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the per-class mean, sample standard deviation and exact quartiles of each compared statistic."""
    images = materialize(
        metadata.select(*by, col("label_name").alias("class"), *COMPARED_STATISTICS)
    )
    values = intensity_long(images, [*by, "class"], COMPARED_STATISTICS)
    key = [*by, "statistic", "class"]
    moments = values.groupBy(*key).agg(
        expr("count(*) AS n_images"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS sd"),
    )
    summary = moments.join(exact_quantiles(values, key, "value", QUARTILES), key)
    rounded = summary.withColumns(
        {name: F.round(name, 2) for name in ("mean", "sd", *QUARTILES)}
    )
    return rounded.orderBy(
        *by, ordinal_position("statistic", COMPARED_STATISTICS), "class"
    )


def class_moments(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count `n`, mean `m` and sample variance `v` of brightness and contrast for each label.

    Results are reported per split and overall.
    """
    values = intensity_long(
        metadata.filter("label IS NOT NULL"),
        [*by, "split", "label"],
        BRIGHTNESS_AND_CONTRAST,
    )
    moments = _aggregate_by_split_and_total(
        values, [*by, "statistic", "label"], *moment_aggregates()
    )
    return moments.select(*by, "split", "statistic", "label", "n", "m", "v")


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions for the count `n`, mean `m` and sample variance `v` of the `value` column."""
    # Merging partial variances can introduce floating-point error when the true variance is 0.
    variance_expr = "if(min(value) = max(value), 0, 1) * var_samp(value) AS v"
    return [expr("count(*) AS n"), expr("avg(value) AS m"), expr(variance_expr)]


def effect_sizes(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot the moments by class and compute the difference in means and Cohen's d.

    Groups missing a class are dropped. Cohen's d is null if the pooled standard deviation is zero or undefined.
    """
    pivoted = moments.groupBy(*by).agg(
        *(
            expr(f"max({name}) FILTER (WHERE label = {label}) AS {name}{label}")
            for label in (0, 1)
            for name in "nmv"
        )
    )
    pooled_sd = "sqrt(try_divide((n0 - 1) * v0 + (n1 - 1) * v1, n0 + n1 - 2))"
    return pivoted.filter("n0 > 0 AND n1 > 0").selectExpr(
        *by,
        "n0 AS n_normal",
        "n1 AS n_pneumonia",
        "m0 AS normal_mean",
        "m1 AS pneumonia_mean",
        "m1 - m0 AS diff",
        f"try_divide(m1 - m0, {pooled_sd}) AS cohens_d",
    )


def intensity_effect_size(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute pneumonia vs. normal effect sizes for brightness and contrast, per split and overall."""
    key = [*by, "statistic", "split"]
    metric_cols = (
        F.round(name, 2).alias(name)
        for name in ("normal_mean", "pneumonia_mean", "diff", "cohens_d")
    )
    effects = effect_sizes(class_moments(metadata, by), key).select(*key, *metric_cols)
    return effects.orderBy(*by, "statistic", *_split_order())


def intensity_histogram(
    metadata: DataFrame, by: Sequence[str] = (), n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute per-class density histograms of brightness and contrast.

    Bins have equal width and span the range of all images, regardless of label. The last bin includes its upper
    edge. A constant statistic gets a single bin with null density.
    """
    images = materialize(
        metadata.select(
            *by, "label", col("label_name").alias("class"), *BRIGHTNESS_AND_CONTRAST
        )
    )
    values = intensity_long(images, [*by, "label", "class"], BRIGHTNESS_AND_CONTRAST)
    labelled = values.filter(is_labelled())
    range_key = [*by, "statistic"]
    key = [*by, "statistic", "class"]
    ranges = materialize(
        values.groupBy(*range_key).agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")
        )
    )

    bin_index = expr(
        f"int(least(1 + coalesce(floor(try_divide({n_bins} * (value - lo), hi - lo)), 0), {n_bins}))"
    )
    counts = (
        lookup(labelled, ranges, range_key)
        .groupBy(*key, bin_index.alias("bin"))
        .agg(expr("count(*) AS n_images"))
    )
    medians = exact_quantiles(labelled, key, "value", {"class_median": 0.5})
    bins = medians.join(ranges, range_key).withColumn(
        "bin", expr(f"explode(sequence(1, if(lo = hi, 1, {n_bins})))")
    )
    histogram = bins.join(counts, [*key, "bin"], "left").fillna({"n_images": 0})
    return histogram.withColumn(
        "class_size", F.sum("n_images").over(Window.partitionBy(*key))
    ).selectExpr(
        *key,
        "bin",
        f"lo + (hi - lo) * (bin - 1) / {n_bins} AS bin_low",
        f"if(bin = {n_bins}, hi, lo + (hi - lo) * bin / {n_bins}) AS bin_high",
        "n_images",
        f"try_divide(n_images, class_size * (hi - lo) / {n_bins}) AS density",
        "class_size",
        "class_median",
    )


def _aggregate_by_split_and_total(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate per split and across all splits. A split whose name equals `TOTAL` is counted only in the total."""
    rollup_levels = explode(array_distinct(array("split", lit(TOTAL))))
    return df.withColumn("split", rollup_levels).groupBy(*by, "split").agg(*aggregates)


def _split_order() -> list[Column]:
    return [
        ordinal_position("split", MODEL_SPLITS),
        col("split") == TOTAL,
        col("split"),
    ]
