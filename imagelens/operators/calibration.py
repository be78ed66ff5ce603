"""Probability calibration metrics for classifier scores. A high AUC only shows that the scores rank well."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def score_calibration(
    scores: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and pneumonia rate per group and non-empty bin, using `n_bins` bins over [0, 1].

    Bins are zero-indexed and include their lower edge; out-of-range scores go to the first or last bin. Each row
    also has its group's Brier score and `calibration_error`, the mean absolute gap weighted by images per bin.
    """
    bin_index = expr(f"int(least(greatest(score * {n_bins}, 0), {n_bins - 1})) AS bin")
    bins = scores.groupBy(*by, bin_index).agg(
        expr("count(*) AS n"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS positive_rate"),
        expr("avg(pow(score - label, 2)) AS squared_error"),
    )
    group_window = Window.partitionBy(*by)
    gap = expr("mean_score - positive_rate")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value).over(group_window) / F.sum("n").over(
            group_window
        )

    errors = {
        "calibration_error": weighted_mean(F.abs(gap)),
        "brier_score": weighted_mean(col("squared_error")),
    }
    return bins.withColumns({"gap": gap, **errors}).drop("squared_error")
