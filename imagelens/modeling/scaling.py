"""Single-pass summary statistics for feature vectors.

A feature column can have any type supported by `iter_feature_blocks`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from imagelens.functions.matrices import iter_feature_blocks, to_list_array


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. Constant features have scale 1."""

    mean: np.ndarray
    scale: np.ndarray

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Centre and scale a block of feature rows."""
        return (features - self.mean) / self.scale


def sum_blocks(
    df: DataFrame,
    features_col: str,
    kernel: Callable[..., np.ndarray],
    *numeric_cols: str
) -> np.ndarray | None:
    """Apply `kernel` to each feature block and sum the resulting fixed-size matrices. Return None if `df` is empty.

    The kernel also receives the block's values for `numeric_cols`. Each task emits one partial-sum matrix, and
    Spark then aggregates each matrix row independently.
    """

    def iter_block_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        offset = 0
        for block in iter_feature_blocks(batch[features_col]):
            yield kernel(
                block,
                *(
                    batch[name].slice(offset, len(block)).to_numpy()
                    for name in numeric_cols
                )
            )
            offset += len(block)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_sum
            for batch in batches
            if batch.num_rows
            for block_sum in iter_block_sums(batch)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "sums": to_list_array(total)}
            )

    partial_sums = df.select(features_col, *numeric_cols).mapInArrow(
        sum_partition, "line bigint, sums array<double>"
    )
    sums = partial_sums.groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    matrix_rows = sums.toArrow().sort_by("line")["sums"]
    return np.stack(matrix_rows.to_numpy()) if len(matrix_rows) else None


def first_feature_vector(df: DataFrame, features_col: str) -> np.ndarray | None:
    """Return the feature vector of an arbitrary row, or None if `df` is empty."""
    row = df.select(features_col).first()
    return (
        None
        if row is None
        else next(
            iter_feature_blocks(pa.array([row.asDict(recursive=True)[features_col]]))
        )[0]
    )


def fit_scaler(df: DataFrame, features_col: str, origin: np.ndarray) -> Scaler:
    """Fit a scaler on `features_col`.

    `origin` is a feature vector from `df`. Shifting by it avoids catastrophic cancellation and makes the sums
    exactly 0 for constant features.
    """

    def compute_power_sums(block: np.ndarray) -> np.ndarray:
        shifted = block - origin
        return np.stack(
            [
                np.full_like(origin, len(block)),
                shifted.sum(axis=0),
                (shifted * shifted).sum(axis=0),
            ]
        )

    count, total, sum_squares = sum_blocks(df, features_col, compute_power_sums)
    return _scaler_from_moments(
        origin + total / count, sum_squares / count - (total / count) ** 2
    )


def fit_scaler_and_correlation(
    df: DataFrame, features_col: str, origin: np.ndarray
) -> tuple[Scaler, np.ndarray]:
    """Like `fit_scaler`, but also compute the covariance matrix of the standardised features in the same pass."""

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(block)), block - origin])
        return augmented.T @ augmented

    sums = sum_blocks(df, features_col, compute_gram_matrix)
    shifted_mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(shifted_mean, shifted_mean)
    scaler = _scaler_from_moments(origin + shifted_mean, covariance.diagonal())
    return scaler, covariance / np.outer(scaler.scale, scaler.scale)


def _scaler_from_moments(mean: np.ndarray, variance: np.ndarray) -> Scaler:
    return Scaler(mean, np.sqrt(np.where(variance > 0, variance, 1.0)))
