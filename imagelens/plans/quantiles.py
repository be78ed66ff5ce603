"""Exact per-group quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile

from imagelens.plans.joins import lookup
from imagelens.plans.ordering import SLICE, with_slices

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with each named quantile of `column`, linearly interpolated. Nulls are ignored.

    Spark's `percentile` holds all of a group's distinct values in one task, so it is used only when they
    fit in one slice. Otherwise values are counted per slice, and only the few slices containing a target
    rank are shuffled and sorted. `df` is scanned up to three times and should be cheap to read.
    """
    values = df.select(*group_cols, col(column).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    sliced, n_slices = with_slices(values, group_cols, ["_value"])
    if n_slices > 1:
        return _quantiles_from_slices(sliced, group_cols, quantiles)
    percentiles = values.groupBy(*group_cols).agg(
        percentile("_value", list(quantiles.values())).alias("_found")
    )
    return percentiles.select(
        *group_cols,
        *(expr(f"_found[{i}]").alias(name) for i, name in enumerate(quantiles)),
    )


def _quantiles_from_slices(
    sliced: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    rank_exprs = {
        name: f"({probability}D * (_total - 1))"
        for name, probability in quantiles.items()
    }
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    slice_bounds = (
        sliced.groupBy(*group_cols, SLICE)
        .count()
        .withColumn("_end", F.sum("count").over(slice_window))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("_start", expr("_end - count"))
    )
    contains_rank = " OR ".join(
        f"(ceil({rank}) >= _start AND floor({rank}) < _end)"
        for rank in rank_exprs.values()
    )
    target_slices = slice_bounds.filter(contains_rank).select(SLICE, "_start", "_total")

    counts = (
        lookup(sliced, target_slices, [SLICE])
        .groupBy(*group_cols, SLICE, "_start", "_total", "_value")
        .count()
    )
    cumulative_count = col("_start") + F.sum("count").over(
        Window.partitionBy(SLICE).orderBy("_value")
    )
    agg_exprs = []
    for name, rank in rank_exprs.items():
        low = f"min(_value) FILTER (WHERE _reached > floor({rank}))"
        high = f"min(_value) FILTER (WHERE _reached > ceil({rank}))"
        interpolated = (
            f"min(ceil({rank}) - {rank}) * {low} + min({rank} - floor({rank})) * {high}"
        )
        agg_exprs.append(expr(f"if({low} = {high}, {low}, {interpolated})").alias(name))
    return (
        counts.withColumn("_reached", cumulative_count)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
