"""Candidate generation for image correlation, using a spatial join on window sketches.

A k-d tree partitions the sketch space into cells by median splits. Every window is a probe and is shuffled to the
cell that contains it. Central windows are also index entries and are replicated to both sides of any nearby split.
Each task partitions its cell further in the same way and emits only matches for sketches close to another image's.
"""

import itertools
import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from imagelens.functions.windows import (
    SKETCH_LENGTH,
    WindowSketcher,
    max_sketch_distance,
    iter_thumbnails,
)
from imagelens.plans.components import build_star_forest

CELL_WINDOWS = 1 << 18

_SAMPLE_IMAGES = 4096
_MIN_WINDOWS_TO_SPLIT = 16
_IMAGE_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 512
_ENTRY_BATCH_SIZE = 4096
# Approximate number of sketches sampled per split, and the fraction near the pivot that indicates a dense cluster.
_SUBSAMPLE_SIZE = 128
_DENSE_CLUSTER_FRACTION = 1 / 8
_WINDOW_DTYPE = np.dtype([("node", "<i8"), ("sketch", "i1", SKETCH_LENGTH)])


class _LeafCell(NamedTuple):
    """Partition tree leaf. An oversized cell that cannot be split gets one tile per (entry part, probe part) pair."""

    number: int
    entry_parts: int
    probe_parts: int


class _SplitNode(NamedTuple):
    axis: int
    value: float
    sides: "tuple[_Cut | _Cell, ...]"


def candidate_buckets(
    images: DataFrame, min_correlation: float, recall: float, windows_per_cell: int
) -> DataFrame:
    """Return (bucket, node, is_probe) rows. Within a bucket, an entry's central window may match a probe's window.

    `images` must have a `node`, a `content_hash` and the pixel columns. The axes and the partition tree are fitted on
    a sample of about 4,096 images, but all images are searched. A cell holds at most about `windows_per_cell` probes.
    """
    radius = max_sketch_distance(min_correlation)
    # Along a single axis, two sketches `radius` apart differ by less than this margin with probability `recall`.
    margin = radius * NormalDist().inv_cdf((1 + recall) / 2) / math.sqrt(SKETCH_LENGTH)
    n_images = images.count()
    sample = _sample_thumbnails(images, n_images)
    sketcher = WindowSketcher(sample)
    sample_windows = _sketch_windows(sketcher, np.arange(len(sample)), iter(sample))
    capacity = windows_per_cell * max(len(sample), 1) / max(n_images, 1)
    tree = _build_partition_tree(*sample_windows, margin, capacity, itertools.count())

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _sketch_windows(
                sketcher, batch["node"].to_numpy(), iter_thumbnails(batch)
            )
            if blocks := list(_tile_blocks(tree, *windows, margin)):
                yield pa.RecordBatch.from_pylist(blocks)

    def search_tile(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        groups = _find_candidate_groups(
            _deserialize_windows(blocks["entries"]),
            _deserialize_windows(blocks["probes"]),
            radius,
            margin,
        )
        rows = [
            np.insert(members, 0, step, axis=1) for step, members in enumerate(groups)
        ]
        step, group, node, is_probe = np.unique(
            np.concatenate([np.empty((0, 4), np.int64), *rows]), axis=0
        ).T
        tile = np.full(len(node), key[0].as_py())
        return pa.table(
            {
                "tile": tile,
                "step": step,
                "group": group,
                "node": node,
                "is_probe": is_probe == 1,
            }
        )

    blocks = images.drop("content_hash").mapInArrow(
        assign_tiles, "tile bigint, entries binary, probes binary"
    )
    schema = "tile bigint, step bigint, group bigint, node bigint, is_probe boolean"
    candidates = blocks.groupBy("tile").applyInArrow(search_tile, schema)
    return candidates.select(
        xxhash64("tile", "step", "group").alias("bucket"), "node", "is_probe"
    )


def _sample_thumbnails(images: DataFrame, n_images: int) -> list[np.ndarray]:
    """Sample and sort thumbnails by content hash, so the result does not depend on the partitioning."""

    def to_thumbnails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights, pixels = zip(
                *((len(image), image.tobytes()) for image in iter_thumbnails(batch)),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "content_hash": batch["content_hash"],
                    "height": heights,
                    "pixels": pixels,
                }
            )

    sampled = images.filter(
        pmod(xxhash64("content_hash"), lit(max(n_images, 1))) < _SAMPLE_IMAGES
    )
    rows = sampled.mapInArrow(
        to_thumbnails, "content_hash string, height bigint, pixels binary"
    ).collect()
    return [
        np.frombuffer(pixels).reshape(height, -1) for _, height, pixels in sorted(rows)
    ]


def _sketch_windows(
    sketcher: WindowSketcher, nodes: np.ndarray, images: Iterator[np.ndarray]
) -> list[np.ndarray]:
    """Sketch the thumbnails and return the entries (central windows) and probes (all windows)."""
    entries = [np.empty(0, _WINDOW_DTYPE)]
    probes = [np.empty(0, _WINDOW_DTYPE)]
    for start in range(0, len(nodes), _IMAGE_BATCH_SIZE):
        positions, is_central, sketches = sketcher.sketches(
            list(itertools.islice(images, _IMAGE_BATCH_SIZE))
        )
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["node"], windows["sketch"] = nodes[start + positions], sketches
        entries.append(windows.compress(is_central))
        probes.append(windows)
    return [np.concatenate(entries), np.concatenate(probes)]


def _build_partition_tree(
    entries: np.ndarray,
    probes: np.ndarray,
    margin: float,
    capacity: float,
    cell_ids: Iterator[int],
) -> _SplitNode | _LeafCell:
    """Recursively split sampled windows until a cell fits `capacity` or its probes are too few or too similar."""
    if len(probes) > max(capacity, _MIN_WINDOWS_TO_SPLIT):
        axis, threshold, _ = _find_median_split(probes)
        if probes["sketch"][:, axis].std() > margin / 2:
            halves = _split_windows(entries, probes, axis, threshold, margin)
            return _SplitNode(
                axis,
                threshold,
                tuple(
                    _build_partition_tree(*half, margin, capacity, cell_ids)
                    for half in halves
                ),
            )
    return _LeafCell(
        next(cell_ids),
        *(max(math.ceil(len(windows) / capacity), 1) for windows in (entries, probes)),
    )


def _tile_blocks(
    tree: _SplitNode | _LeafCell, entries: np.ndarray, probes: np.ndarray, margin: float
) -> Iterator[dict]:
    """Route windows through the partition tree and yield one serialized row per tile of each non-empty leaf."""
    if not len(entries) and not len(probes):
        return
    if isinstance(tree, _SplitNode):
        for child, half in zip(
            tree.sides,
            _split_windows(entries, probes, tree.axis, tree.value, margin),
            strict=True,
        ):
            yield from _tile_blocks(child, *half, margin)
        return
    tiles = itertools.product(
        _serialize_windows(entries, tree.entry_parts),
        _serialize_windows(probes, tree.probe_parts),
    )
    for tile_index, (entry_block, probe_block) in enumerate(tiles):
        yield {
            "tile": tree.number << 32 | tile_index,
            "entries": entry_block,
            "probes": probe_block,
        }


def _serialize_windows(windows: np.ndarray, n_parts: int) -> list[bytes]:
    part_ids = windows["node"] % n_parts
    return [
        windows.compress(part_ids == part_id).tobytes() for part_id in range(n_parts)
    ]


def _deserialize_windows(blocks: pa.ChunkedArray) -> np.ndarray:
    """Deserialize windows and sort them by sketch, so splits do not depend on block arrival order."""
    windows = np.frombuffer(b"".join(blocks.to_pylist()), _WINDOW_DTYPE)
    return windows.take(
        np.frombuffer(windows["sketch"].tobytes(), f"S{SKETCH_LENGTH}").argsort()
    )


def _find_candidate_groups(
    entries: np.ndarray, probes: np.ndarray, radius: float, margin: float
) -> Iterator[np.ndarray]:
    """Yield (group, node, is_probe) arrays that group entries and probes within `radius` of each other.

    A dense cluster is emitted as one group with every entry that could match it, to avoid enumerating its pairs.
    """
    stack = [(entries, probes)]
    while stack:
        entries, probes = stack.pop()
        if not len(entries) or not len(probes):
            continue
        if len(probes) <= _PROBE_BATCH_SIZE:
            for start in range(0, len(entries), _ENTRY_BATCH_SIZE):
                yield from _brute_force_groups(
                    entries[start : start + _ENTRY_BATCH_SIZE], probes, radius
                )
            continue
        axis, threshold, pivot = _find_median_split(probes)
        if (
            _distances(_subsample(probes), pivot) <= radius
        ).mean() < _DENSE_CLUSTER_FRACTION:
            stack += _split_windows(entries, probes, axis, threshold, margin)
            continue
        distances = _distances(probes, pivot)
        in_cluster = distances <= radius
        near_cluster = (
            _distances(entries, pivot) <= radius + distances[in_cluster].max()
        )
        if near_cluster.any():
            nodes = np.concatenate(
                [entries["node"][near_cluster], probes["node"][in_cluster]]
            )
            yield np.column_stack(
                [
                    np.zeros_like(nodes),
                    nodes,
                    np.arange(len(nodes)) >= near_cluster.sum(),
                ]
            )
        stack.append((entries, probes.compress(~in_cluster)))


def _brute_force_groups(
    entries: np.ndarray, probes: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Compare all entry-probe pairs and yield the connected components of cross-image pairs within `radius`."""
    left = entries["sketch"].astype(np.float32)
    right = probes["sketch"].astype(np.float32)
    similarity = left @ right.T
    similarity -= np.einsum("ij,ij->i", right, right) / 2
    within_radius = (
        similarity >= (np.einsum("ij,ij->i", left, left)[:, None] - radius**2) / 2
    )
    entry_idx, probe_idx = np.divmod(np.flatnonzero(within_radius), len(probes))
    is_cross_image = entries["node"][entry_idx] != probes["node"][probe_idx]
    if is_cross_image.any():
        forest = build_star_forest(
            entry_idx[is_cross_image], len(entries) + probe_idx[is_cross_image]
        )
        groups = np.tile(forest["root"], 2)
        indices = np.concatenate([forest["root"], forest["node"]])
        nodes = np.concatenate([entries["node"], probes["node"]])
        yield np.column_stack([groups, nodes[indices], indices >= len(entries)])


def _subsample(windows: np.ndarray) -> np.ndarray:
    return windows[:: max(len(windows) // _SUBSAMPLE_SIZE, 1)]


def _find_median_split(probes: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Return the probes' highest-variance axis, a split threshold next to the median, and the median sketch."""
    sketches = _subsample(probes)["sketch"].astype(np.float32)
    axis = int(sketches.var(axis=0).argmax())
    median = sketches[sketches[:, axis].argsort(stable=True)[len(sketches) // 2]]
    return axis, min(median[axis] + 0.5, probes["sketch"][:, axis].max() - 0.5), median


def _split_windows(
    entries: np.ndarray, probes: np.ndarray, axis: int, threshold: float, margin: float
) -> list[tuple]:
    """Split entries and probes at `threshold`, lower side first. Entries within `margin` of it go to both sides."""
    offsets = entries["sketch"][:, axis] - threshold
    is_below = probes["sketch"][:, axis] < threshold
    return [
        (entries.compress(offsets <= margin), probes.compress(is_below)),
        (entries.compress(offsets >= -margin), probes.compress(~is_below)),
    ]


def _distances(windows: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return np.linalg.norm(windows["sketch"] - sketch, axis=1)
