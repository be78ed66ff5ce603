"""Per-image pixel statistics, computed on Arrow batches.

Spark cannot reinterpret bytes as numbers, so these run in Python UDFs. The statistics are split across two
UDFs so that Catalyst can prune the more expensive one when its results are unused.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

from imagelens.functions.matrices import to_numpy_matrix, iter_row_blocks
from imagelens.functions.pixels import is_decodable
from imagelens.spec import BYTES_PER_VALUE


def intensity_moments() -> Column:
    """Return a (mean, sd) struct over all pixels and channels. Fields are null for unreadable images."""
    return _apply_image_kernel(_compute_moments, ("mean", "sd"))


def intensity_levels() -> Column:
    """Return a (min, max, median, black, white) struct. Fields are null for unreadable images.

    `black` and `white` are the fractions of values at 0 and at the dtype's maximum. `white` is null for floats.
    """
    return _apply_image_kernel(
        _compute_levels, ("min", "max", "median", "black", "white")
    )


def _compute_moments(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "f":
        upcast = values.astype(np.float64)
        return np.column_stack([upcast.mean(axis=1), upcast.std(axis=1)])
    # Exact integer sums give images with equal variance identical SDs, so they tie in rankings.
    # Centre the sum of squares on the integer part of the mean to avoid overflow and catastrophic cancellation.
    size = values.shape[1]
    upcast = values.astype(np.int64)
    total = upcast.sum(axis=1)
    mean_floor, remainder = np.divmod(total, size)
    sum_squares = np.einsum("ij,ij->i", upcast, upcast) - mean_floor * (
        total + remainder
    )
    return np.column_stack(
        [
            total / size,
            np.sqrt(sum_squares * float(size) - remainder * remainder) / size,
        ]
    )


def _compute_levels(values: np.ndarray) -> np.ndarray:
    size = values.shape[1]
    if values.dtype.kind == "f":
        sorted_values = np.sort(values, axis=1)
        white_fraction = np.full(len(values), np.nan)
    else:
        # NumPy's stable sort uses radix sort for small integer types.
        sorted_values = np.sort(values, axis=1, kind="stable")
        white_fraction = (values == np.iinfo(values.dtype).max).sum(
            axis=1, dtype=np.int32
        ) / size
    median = (
        sorted_values[:, (size - 1) // 2].astype(np.float64)
        + sorted_values[:, size // 2]
    ) / 2
    black_fraction = (values == 0).sum(axis=1, dtype=np.int32) / size
    return np.column_stack(
        [
            sorted_values[:, 0],
            sorted_values[:, -1],
            median,
            black_fraction,
            white_fraction,
        ]
    )


def _apply_image_kernel(
    kernel: Callable[[np.ndarray], np.ndarray], fields: tuple[str, ...]
) -> Column:
    """Apply a matrix kernel in an Arrow UDF, grouping each batch's images by dtype and byte length."""

    def pixel_statistics(pixels: pa.Array, dtypes: pa.Array) -> pa.Array:
        result = np.full((len(pixels), len(fields)), np.nan)
        lengths = pc.binary_length(pixels).fill_null(0).to_numpy()
        for dtype in BYTES_PER_VALUE:
            dtype_mask = (
                pc.equal(dtypes, dtype).fill_null(False).to_numpy(zero_copy_only=False)
            )
            for length in np.unique(lengths[dtype_mask]):
                row_indices = np.flatnonzero(dtype_mask & (lengths == length))
                values = to_numpy_matrix(pixels.take(row_indices), dtype)
                if values.dtype.kind == "f":
                    is_finite = np.isfinite(values).all(axis=1)
                    row_indices, values = row_indices[is_finite], values[is_finite]
                if len(row_indices):
                    result[row_indices] = np.concatenate(
                        [kernel(block) for block in iter_row_blocks(values)]
                    )
        return pa.StructArray.from_arrays(
            [pa.array(field, from_pandas=True) for field in result.T], fields
        )

    schema = ", ".join(f"{field} double" for field in fields)
    return arrow_udf(pixel_statistics, schema)(
        "pixels", when(is_decodable(), col("dtype"))
    )
