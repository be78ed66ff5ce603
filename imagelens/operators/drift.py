"""Data drift metrics for each hospital's images."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, avg, col, expr, inline, lag, trunc, when

from imagelens.functions.identity import is_labelled
from imagelens.functions.pixels import has_standard_format, is_standard
from imagelens.operators.feed import deduplicate_arrivals
from imagelens.operators.profile import (
    intensity_long,
    profile_images,
    profile_standard_images,
    with_statistics,
)
from imagelens.plans.ordering import running_totals
from imagelens.spec import BRIGHTNESS_AND_CONTRAST

# Maps each drift metric to its month-over-month change column.
_CHANGE_COLUMNS = {
    "positive_rate": "positive_rate_change",
    "avg_pixels": "pixels_change",
    "avg_brightness": "brightness_change",
    "avg_contrast": "contrast_change",
}


def drift_aggregates() -> list[Column]:
    """Return aggregate expressions for the drift metrics of profiled images.

    These are the positive rate, the mean size of readable images, and the mean brightness and contrast of
    standard-format images.
    """
    return [
        avg(when(is_labelled(), col("label"))).alias("positive_rate"),
        expr(
            "avg(if(mean_intensity IS NULL, NULL, double(height) * width)) AS avg_pixels"
        ),
        avg(when(has_standard_format(), col("mean_intensity"))).alias("avg_brightness"),
        avg(when(has_standard_format(), col("std_intensity"))).alias("avg_contrast"),
    ]


def hospital_drift(images: DataFrame) -> DataFrame:
    """Compute drift metrics per hospital and month, with their change from the previous calendar month."""
    profiles = profile_images(
        images.filter("hospital_id IS NOT NULL AND study_date IS NOT NULL")
    )
    monthly_metrics = profiles.groupBy(
        "hospital_id", trunc("study_date", "month").alias("month")
    ).agg(expr("count(*) AS n_images"), *drift_aggregates())
    window = Window.partitionBy("hospital_id").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return monthly_metrics.withColumns(
        {
            change_col: when(is_consecutive, col(metric) - lag(metric).over(window))
            for metric, change_col in _CHANGE_COLUMNS.items()
        }
    )


def intensity_distribution_drift(arrivals: DataFrame, images: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between monthly arrivals and their hospital's stored images.

    The largest gap between the two empirical CDFs occurs at or just before an arrival's value. Each such value
    is therefore ranked against the hospital's baseline once, which avoids replicating the baseline per month.
    """
    incoming = deduplicate_arrivals(with_statistics(arrivals.filter(is_standard())))
    baseline = profile_standard_images(images.filter("hospital_id IS NOT NULL"))
    combined = incoming.selectExpr(
        "hospital_id",
        "trunc(date(arrived_at), 'month') AS month",
        *BRIGHTNESS_AND_CONTRAST,
    )
    combined = combined.unionByName(
        baseline.selectExpr(
            "hospital_id", "date(NULL) AS month", *BRIGHTNESS_AND_CONTRAST
        )
    )

    key = ["hospital_id", "statistic"]
    grouped = intensity_long(
        combined, ["hospital_id", "month"], BRIGHTNESS_AND_CONTRAST
    ).groupBy(*key, "value", "month")
    value_counts = (
        grouped.agg(expr("count(*) AS n"))
        .groupBy(*key, "value")
        .agg(
            expr("sum(if(month IS NULL, n, 0)) AS held"),
            expr(
                "collect_list(struct(month, n AS arrived)) FILTER (WHERE month IS NOT NULL) AS months"
            ),
        )
    )
    ranked = running_totals(value_counts, key, ["value"], ["held"]).select(
        *key, "value", "held", "held_running", "held_total", inline("months")
    )
    cdf_gap_at = (
        "arrived_running / arrived_total - try_divide(held_running, held_total)"
    )
    cdf_gap_before = "(arrived_running - arrived) / arrived_total - try_divide(held_running - held, held_total)"
    return (
        running_totals(ranked, [*key, "month"], ["value"], ["arrived"])
        .groupBy("hospital_id", "month", "statistic")
        .agg(
            expr("sum(arrived) AS n_arrivals"),
            expr("max(held_total) AS n_baseline"),
            expr(
                f"max(greatest(abs({cdf_gap_at}), abs({cdf_gap_before}))) AS ks_distance"
            ),
        )
    )
