"""Bootstrap confidence intervals for AUC without replicating the data for each resample.

AUC depends only on the class counts in each segment of the ROC curve. Spark therefore aggregates each
curve into a bounded number of cells, and resampling a class with replacement reduces to a single
multinomial draw over those cells.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from imagelens.operators import roc
from imagelens.plans.lineage import materialize

RESAMPLES = 4000

# Number of bins per ROC axis. Binning is lossless for classes with at most this many scores.
_GRID_SIZE = 128


def auc_confidence_intervals(
    steps: DataFrame, by: Sequence[str], n_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute the exact AUC and its 95% stratified percentile interval for each group that has both classes."""
    steps = materialize(steps.filter("n_negative > 0 AND n_positive > 0"))
    # Steps within the same grid square share a cell; a step that crosses a grid line gets its own cell.
    start_bin = f"(fp - negatives) * {_GRID_SIZE} DIV n_negative + (tp - positives) * {_GRID_SIZE} DIV n_positive"
    end_bin = f"fp * {_GRID_SIZE} DIV n_negative + tp * {_GRID_SIZE} DIV n_positive"
    cells = steps.groupBy(*by, expr(f"{start_bin} + {end_bin} AS cell")).agg(
        expr("sum(negatives) AS negatives"), expr("sum(positives) AS positives")
    )
    curves = cells.groupBy(*by).agg(
        expr("sort_array(collect_list(struct(cell, negatives, positives))) AS cells")
    )

    def compute_ci_offsets(negatives: pa.Array, positives: pa.Array) -> pa.Array:
        offsets = [
            _bootstrap_ci_offsets(
                neg_counts.values.to_numpy(),
                pos_counts.values.to_numpy(),
                n_resamples,
                seed,
            )
            for neg_counts, pos_counts in zip(negatives, positives, strict=True)
        ]
        return pa.array(offsets, pa.list_(pa.float64()))

    ci_offsets = arrow_udf(compute_ci_offsets, "array<double>")(
        "cells.negatives", "cells.positives"
    )
    # The rows are few but compute-heavy, so set the partition count explicitly instead of basing it on data size.
    repartitioned = curves.repartition(
        steps.sparkSession.sparkContext.defaultParallelism, *by
    )
    return (
        repartitioned.select(*by, ci_offsets.alias("deviations"))
        .join(roc.roc_auc(steps, by), list(by))
        .selectExpr(
            *by,
            "n_negative + n_positive AS n",
            "roc_auc",
            "least(greatest(roc_auc + deviations[0], 0), 1) AS ci_low",
            "least(greatest(roc_auc + deviations[1], 0), 1) AS ci_high",
        )
    )


def _bootstrap_ci_offsets(
    negatives: np.ndarray, positives: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the interval bounds as offsets from the binned AUC, so that any binning bias cancels out."""
    rng = np.random.default_rng(seed)
    resampled = [
        rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples)
        for counts in (negatives, positives)
    ]
    return np.quantile(_cell_auc(*resampled), [0.025, 0.975]) - _cell_auc(
        negatives, positives
    )


def _cell_auc(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    neg_fractions, pos_fractions = (
        counts / counts.sum(-1, keepdims=True) for counts in (negatives, positives)
    )
    return (neg_fractions * (pos_fractions.cumsum(-1) - pos_fractions / 2)).sum(-1)
