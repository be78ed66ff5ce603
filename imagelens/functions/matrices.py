"""Conversions between Arrow columns and NumPy matrices with one image per row."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from imagelens.spec import STANDARD_WHITE

SCALED_PIXEL_FIELDS = ("pixels", "source_mean", "source_sd")

# Kernels upcast pixels to 64 bits. Processing this many values at a time keeps those copies small.
_BLOCK_VALUES = 1 << 19


def to_numpy_matrix(pixels: pa.Array, dtype: str = "uint8") -> np.ndarray:
    """Return a zero-copy matrix view of a non-empty column of equal-length little-endian byte strings."""
    _, offset_buffer, data_buffer = pixels.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(pixels.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_type, pixels.offset + len(pixels) + 1)
    raw_bytes = np.frombuffer(data_buffer, np.uint8)[
        offsets[pixels.offset] : offsets[-1]
    ]
    return raw_bytes.view(np.dtype(dtype).newbyteorder("<")).reshape(len(pixels), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_blocks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over a matrix in blocks of consecutive rows."""
    block_rows = max(1, _BLOCK_VALUES // matrix.shape[1])
    return (
        matrix[start : start + block_rows]
        for start in range(0, len(matrix), block_rows)
    )


def iter_feature_blocks(features: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over a non-empty feature column in blocks of doubles.

    Arrays pass through unchanged and standard pixels are scaled to [0, 1]. For a struct of SCALED_PIXEL_FIELDS,
    pixels are standardized using the source mean and SD, treating an SD of 0 as 1.
    """
    if pa.types.is_struct(features.type):
        pixels, means, sds = features.flatten()
        matrix = to_numpy_matrix(pixels)
        mean = means.to_numpy()[:, None]
        sd = sds.to_numpy()[:, None]
        block_iters = (
            iter_row_blocks(np.broadcast_to(arr, matrix.shape))
            for arr in (matrix, mean, np.where(sd > 0, sd, 1))
        )
        return (
            (values - centre) / scale
            for values, centre, scale in zip(*block_iters, strict=True)
        )
    if pa.types.is_list(features.type):
        return iter_row_blocks(features.flatten().to_numpy().reshape(len(features), -1))
    return (
        block / STANDARD_WHITE for block in iter_row_blocks(to_numpy_matrix(features))
    )


def map_features(
    column: Column | str,
    kernel: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Build an array column by applying `kernel` to each feature block. The kernel must preserve the row count."""

    def feature_rows(features: pa.Array) -> pa.Array:
        return to_list_array(
            np.concatenate([kernel(block) for block in iter_feature_blocks(features)])
        )

    return arrow_udf(feature_rows, f"array<{element_type}>")(column)
