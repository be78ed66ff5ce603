"""Square sliding windows for image correlation, and compact sketches of those windows."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PIXEL_COLUMNS = ["height", "width", "channels", "dtype", "pixels"]
WINDOW_SIDE = 24
THUMBNAIL_SIDE = 28
SKETCH_LENGTH = 32

_OFFSETS = np.array(
    list(np.ndindex(THUMBNAIL_SIDE - WINDOW_SIDE + 1, THUMBNAIL_SIDE - WINDOW_SIDE + 1))
)
# Number of sketch quantization steps per unit length.
_QUANTIZATION_STEPS = 254
# Tolerance, relative to the window mean, for the rounding error that averaging leaves in a constant window.
_FLAT_WINDOW_TOLERANCE = 1e-11


def iter_thumbnails(images: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each image with its channels averaged and sides over 28 downsampled to 28 by area averaging."""
    for row in zip(*images.select(PIXEL_COLUMNS).columns, strict=True):
        height, width, channels, dtype, pixels = (value.as_py() for value in row)
        values = np.frombuffer(pixels, np.dtype(dtype).newbyteorder("<")).reshape(
            height, width, channels
        )
        thumbnail = values.mean(axis=2, dtype=np.float64)
        if max(height, width) > THUMBNAIL_SIDE:
            thumbnail = _area_weights(height) @ thumbnail @ _area_weights(width).T
        yield thumbnail


def unit_windows(thumbnail: np.ndarray) -> np.ndarray:
    """Return all windows as mean-centred unit vectors, central window first. Constant windows become zero vectors.

    The dot product of two such vectors is the windows' Pearson correlation.
    """
    grid = np.lib.stride_tricks.sliding_window_view(
        thumbnail, (WINDOW_SIDE, WINDOW_SIDE)
    )
    central_index = (grid.shape[0] - 1) // 2 * grid.shape[1] + (grid.shape[1] - 1) // 2
    windows = np.roll(grid.reshape(-1, WINDOW_SIDE**2), -central_index, axis=0)
    means = windows.mean(axis=1, keepdims=True)
    windows -= means
    norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))[:, None]
    return windows / np.where(
        norms > _FLAT_WINDOW_TOLERANCE * np.abs(means), norms, np.inf
    )


def max_sketch_distance(min_correlation: float) -> float:
    """Return the maximum sketch distance for windows with at least `min_correlation`, allowing for rounding."""
    return _QUANTIZATION_STEPS * math.sqrt(2 * (1 - min_correlation)) + math.sqrt(
        SKETCH_LENGTH / 6
    )


class WindowSketcher:
    """Projects unit windows onto the principal components of a thumbnail sample, quantized to one byte each.

    Projection and clipping never increase the distance between windows. The sample therefore affects how well
    unrelated windows are separated, but not the recall of duplicates.
    """

    def __init__(self, sample: Sequence[np.ndarray]) -> None:
        windows = np.reshape(
            [unit_windows(thumbnail)[0].copy() for thumbnail in sample],
            (-1, WINDOW_SIDE**2),
        )
        mean = windows.sum(axis=0) / max(len(windows), 1)
        axes = (
            _QUANTIZATION_STEPS
            * np.linalg.eigh((windows - mean).T @ (windows - mean)).eigenvectors[
                :, -SKETCH_LENGTH:
            ]
        )
        self._origin = (mean @ axes).astype(np.float32)
        # Mean-centring the axes is equivalent to mean-centring every window.
        self._axes = _expand_window_weights(axes - axes.mean(axis=0)).astype(np.float32)
        self._boxes = _expand_window_weights(np.ones((WINDOW_SIDE**2, 1)))

    def sketches(
        self, images: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the thumbnail indices, central-window flags and sketches of all non-constant windows."""
        padded = np.zeros((len(images), THUMBNAIL_SIDE, THUMBNAIL_SIDE))
        # Subtract a reference pixel shared by all windows to preserve precision in the sums of squares.
        ref_pixels = np.array(
            [image[WINDOW_SIDE // 2, WINDOW_SIDE // 2] for image in images]
        )
        for padded_image, image, ref_pixel in zip(
            padded, images, ref_pixels, strict=True
        ):
            padded_image[: image.shape[0], : image.shape[1]] = image - ref_pixel
        values = padded.reshape(-1, THUMBNAIL_SIDE**2)
        means = values @ self._boxes / WINDOW_SIDE**2
        norms = np.sqrt(
            np.maximum(values**2 @ self._boxes - means**2 * WINDOW_SIDE**2, 0)
        )
        max_offsets = (
            np.reshape([image.shape for image in images], (-1, 1, 2)) - WINDOW_SIDE
        )
        is_valid = (_OFFSETS <= max_offsets).all(axis=2) & (
            norms > _FLAT_WINDOW_TOLERANCE * np.abs(means + ref_pixels[:, None])
        )

        scales = np.maximum(norms.max(axis=1, keepdims=True), np.finfo(float).tiny)
        projections = ((values / scales).astype(np.float32) @ self._axes).reshape(
            *is_valid.shape, SKETCH_LENGTH
        )
        coords = (
            projections[is_valid] / (norms / scales)[is_valid, None].astype(np.float32)
            - self._origin
        )
        is_central = (_OFFSETS == max_offsets // 2).all(axis=2)
        return (
            np.nonzero(is_valid)[0],
            is_central[is_valid],
            np.rint(coords).clip(-127, 127).astype(np.int8),
        )


def _area_weights(src_size: int) -> np.ndarray:
    """Return the area-averaging weights that map `src_size` pixels to thumbnail pixels along one axis."""
    dst_size = min(src_size, THUMBNAIL_SIDE)
    dst_edges = np.arange(dst_size + 1)[:, None] * src_size
    src_edges = np.arange(src_size + 1) * dst_size
    return (
        np.maximum(
            np.minimum(dst_edges[1:], src_edges[1:])
            - np.maximum(dst_edges[:-1], src_edges[:-1]),
            0,
        )
        / src_size
    )


def _expand_window_weights(weights: np.ndarray) -> np.ndarray:
    """Zero-pad each column of window weights to thumbnail size, once per window offset."""
    expanded = np.zeros(
        (THUMBNAIL_SIDE, THUMBNAIL_SIDE, len(_OFFSETS), weights.shape[1])
    )
    for offset_index, (top, left) in enumerate(_OFFSETS):
        expanded[top:, left:][:WINDOW_SIDE, :WINDOW_SIDE, offset_index] = (
            weights.reshape(WINDOW_SIDE, WINDOW_SIDE, -1)
        )
    return expanded.reshape(THUMBNAIL_SIDE**2, -1)
