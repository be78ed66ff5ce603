"""Exact Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a radius of at least -1, such that the radii sum to
distance - m + 1. Any two fingerprints within the distance are then within the radius in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any allocation with that sum is correct, so each
fingerprint uses its lowest-cost allocation and skips partitions that would produce many candidates.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from imagelens.llm.text import concat_ranges, run_starts
from imagelens.llm.totals import aggregate_array
from imagelens.plans.components import build_star_forest
from imagelens.plans.tiles import assign_tiles, map_tiles

BITS = 64

# Maximum bits per slice. Candidate counts are estimated from histograms over slices of a bit partition.
_SLICE_BITS = 11
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 1000
_ROW_BATCH_SIZE = 1 << 18
_PAIR_BATCH_SIZE = 1 << 21
_SMALL_TILE_SIDE = 64
_MAX_CACHED_NODES = 1 << 19
_ENTRY_SCHEMA = "bucket bigint, fingerprint bigint, is_probe boolean"


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with per-slice fractions of fingerprints at each distance from each slice value."""

    bits: list[int]
    shares: list[np.ndarray]

    def buckets(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return bucket keys, setting all bits outside this partition to distinguish it from other partitions."""
        return fingerprints | ~np.uint64(sum(1 << bit for bit in self.bits))

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip at most `radius` of the partition's bits."""
        subsets = (
            subset
            for n_flips in range(radius + 1)
            for subset in itertools.combinations(self.bits, n_flips)
        )
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        )

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of the corpus returned as candidates for each radius and query fingerprint."""
        distribution = np.zeros((len(self.shares[0]), len(fingerprints)))
        distribution[0] = 1
        for bits, table in zip(_split_bit_slices(self.bits), self.shares, strict=True):
            slice_shares = table[:, _extract_bits(fingerprints, bits)]
            distribution = np.stack(
                [
                    (distribution[: d + 1] * slice_shares[d::-1]).sum(axis=0)
                    for d in range(len(slice_shares))
                ]
            )
        return distribution.cumsum(axis=0)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return edges (node, root) with the same connected components as the graph of pairs within `max_distance`.

    `fingerprints` must have distinct bigints in `fingerprint` and is scanned several times. Every edge is verified,
    and each task emits only spanning forests of its matching pairs. Buckets with more than `tile_rows` entries or
    probes are split across tasks in tiles of about that size. `n_partitions` affects only performance.
    """
    fingerprints = fingerprints.select("fingerprint")
    corpus_size, correlations = _compute_bit_correlations(fingerprints)
    groups = group_bits(
        correlations, n_partitions or _choose_partition_count(corpus_size, max_distance)
    )
    partitions = _profile_partitions(fingerprints, groups, max_distance, corpus_size)

    def generate_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _entries(_fingerprints_as_uint64(batch), partitions, corpus_size)

    tiled = assign_tiles(
        fingerprints.mapInArrow(generate_entries_and_probes, _ENTRY_SCHEMA),
        "fingerprint",
        tile_rows,
    )
    return map_tiles(
        tiled, _CandidateVerifier(max_distance), "node bigint, root bigint"
    )


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group correlated bits into evenly sized partitions, seeding each with the most correlated free bit."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), n_partitions)):
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost radii that satisfy the pigeonhole principle, by dynamic programming over partitions.

    `costs[p, r, q]` is the cost of radius r in partition p for query q, for r from 0 to the maximum distance.
    Radius -1 has zero cost. Returns the radius for each partition and query.
    """
    n_partitions, budget, n_queries = costs.shape
    # A partition with radius r uses r + 1 units of the budget.
    costs_by_units = np.concatenate(
        [np.zeros((n_partitions, 1, n_queries)), costs], axis=1
    )
    min_costs = np.full((budget + 1, n_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs_by_units:
        options = [
            partition_costs[: used_units + 1] + min_costs[used_units::-1]
            for used_units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining_units = np.full(n_queries, budget)
    radii = []
    for choice in reversed(choices):
        units = choice[remaining_units, np.arange(n_queries)]
        radii.append(units - 1)
        remaining_units = remaining_units - units
    return np.stack(radii[::-1])


def _compute_bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the bits' Pearson correlation matrix. Constant bits have zero correlation."""

    def accumulate(products: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = np.ones((batch.num_rows, BITS + 1))
        bits[:, :BITS] = np.unpackbits(
            _fingerprints_as_uint64(batch).view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        products += (bits.T @ bits).astype(np.int64)

    products = aggregate_array(fingerprints, accumulate, (BITS + 1, BITS + 1))
    moments = products / max(products[BITS, BITS], 1)
    covariances = moments[:BITS, :BITS] - np.outer(
        moments[BITS, :BITS], moments[BITS, :BITS]
    )
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return int(products[BITS, BITS]), covariances / np.outer(std_devs, std_devs)


def _choose_partition_count(corpus_size: int, max_distance: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small on a large corpus. Where possible, the count
    is capped at `max_distance` so that there are radii left to allocate.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        allocation = map(len, np.array_split(np.arange(max_distance + 1), n_partitions))
        return sum(_hamming_ball_size(width, units - 1) for units in allocation) * (
            _PROBE_COST + corpus_size / 2**width
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _profile_partitions(
    fingerprints: DataFrame,
    groups: Sequence[list[int]],
    max_distance: int,
    corpus_size: int,
) -> list[BitPartition]:
    slices = [bits for group in groups for bits in _split_bit_slices(group)]

    def accumulate(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        for histogram, bits in zip(histograms, slices, strict=True):
            histogram += np.bincount(
                _extract_bits(_fingerprints_as_uint64(batch), bits),
                minlength=len(histogram),
            )

    tables = []
    for histogram, bits in zip(
        aggregate_array(fingerprints, accumulate, (len(slices), 1 << _SLICE_BITS)),
        slices,
        strict=True,
    ):
        values = np.arange(1 << len(bits))
        table = np.zeros((max_distance + 1, len(values)))
        table[0] = histogram[values] / max(corpus_size, 1)
        for position in range(len(bits)):
            table[1:] += table[:-1, values ^ (1 << position)]
        tables.append(table)
    table_iter = iter(tables)
    return [
        BitPartition(group, [next(table_iter) for _ in _split_bit_slices(group)])
        for group in groups
    ]


def _entries(
    fingerprints: np.ndarray, partitions: Sequence[BitPartition], corpus_size: int
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint, yield one index entry per partition and probes for buckets within its allocated radii."""
    costs = []
    for partition in partitions:
        n_candidates = corpus_size * partition.share_within(fingerprints)
        n_probes = np.array(
            [
                _hamming_ball_size(len(partition.bits), radius)
                for radius in range(len(n_candidates))
            ],
            float,
        )
        costs.append(n_candidates + _PROBE_COST * n_probes[:, None])
    for partition, radii in zip(
        partitions, allocate_radii(np.stack(costs)), strict=True
    ):
        yield _build_entry_batch(partition.buckets(fingerprints), fingerprints, False)
        for radius in np.unique(radii[radii >= 0]):
            queries = fingerprints[radii == radius]
            masks = partition.flips(radius)
            for batch in np.array_split(
                queries, math.ceil(len(queries) * len(masks) / _ROW_BATCH_SIZE)
            ):
                yield _build_entry_batch(
                    (partition.buckets(batch)[:, None] ^ masks).ravel(),
                    batch.repeat(len(masks)),
                    True,
                )


class _CandidateVerifier:
    """Compares probes with index entries in each of a task's tiles. Entries must precede probes within a tile.

    Clusters of near-duplicates become connected quickly, so the verifier keeps a bounded cache of component roots.
    It emits only edges that merge components and, in large tiles, skips pairs that are both already in the
    dominant component.
    """

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.nodes = self.roots = np.zeros(0, np.int64)

    def __call__(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprints = tiles["fingerprint"].to_numpy()
        is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
        starts = run_starts(tiles["tile"].to_numpy())
        n_probes = np.add.reduceat(is_probe.astype(np.intp), starts)
        n_entries = np.diff(starts, append=len(is_probe)) - n_probes
        is_large = np.minimum(n_entries, n_probes) > _SMALL_TILE_SIDE

        small_tiles = np.flatnonzero(~is_large & (n_entries > 0))
        probe_tiles = small_tiles.repeat(n_probes[small_tiles])
        left = concat_ranges(
            starts[small_tiles] + n_entries[small_tiles], n_probes[small_tiles]
        ).repeat(n_entries[probe_tiles])
        right = concat_ranges(starts[probe_tiles], n_entries[probe_tiles])
        is_match = self._are_close(fingerprints[left], fingerprints[right])
        roots = self._roots_of(fingerprints)
        yield self._connect(roots[left[is_match]], roots[right[is_match]])
        for start, entry_count, probe_count in zip(
            starts[is_large], n_entries[is_large], n_probes[is_large], strict=True
        ):
            entries, probes = np.split(
                fingerprints[start : start + entry_count + probe_count], [entry_count]
            )
            for probe_batch in np.array_split(
                probes, math.ceil(entry_count * probe_count / _PAIR_BATCH_SIZE)
            ):
                yield self._connect(*self._close_roots(entries, probe_batch))

    def _close_roots(self, entries: np.ndarray, probes: np.ndarray) -> np.ndarray:
        entry_roots = self._roots_of(entries)
        probe_roots = self._roots_of(probes)
        dominant_root = np.sort(entry_roots)[len(entries) // 2]
        in_dominant = probe_roots == dominant_root
        root_pairs = []
        for rows, columns in (
            (~in_dominant, slice(None)),
            (in_dominant, entry_roots != dominant_root),
        ):
            probe_indices, entry_indices = np.nonzero(
                self._are_close(probes[rows, None], entries[columns])
            )
            root_pairs.append(
                (probe_roots[rows][probe_indices], entry_roots[columns][entry_indices])
            )
        return np.concatenate(root_pairs, axis=1)

    def _connect(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        """Return the edges that merge the given pairs of roots, and update the root cache unless it is full."""
        edges = build_star_forest(left[left != right], right[left != right])
        if len(edges) and len(self.nodes) < _MAX_CACHED_NODES:
            nodes = edges["node"].to_numpy()
            roots = edges["root"].to_numpy()
            positions = np.searchsorted(self.nodes, nodes)
            self.roots = np.insert(
                _remap_values(self.roots, nodes, roots), positions, roots
            )
            self.nodes = np.insert(self.nodes, positions, nodes)
        return edges

    def _roots_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return _remap_values(fingerprints, self.nodes, self.roots)

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right).view(np.uint64)) <= self.max_distance


def _remap_values(
    values: np.ndarray, keys: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    """Map values found in the sorted `keys` to their replacements, leaving other values unchanged."""
    if not len(keys):
        return values
    positions = np.searchsorted(keys, values) % len(keys)
    return np.where(keys[positions] == values, replacements[positions], values)


def _build_entry_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = [
        buckets.view(np.int64),
        fingerprints.view(np.int64),
        np.full(len(buckets), is_probe),
    ]
    return pa.record_batch(columns, names=["bucket", "fingerprint", "is_probe"])


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _split_bit_slices(bits: Sequence[int]) -> list[list[int]]:
    return [
        bit_slice.tolist()
        for bit_slice in np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
    ]


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    ).astype(np.intp)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the `width`-bit values within Hamming distance `radius` of a given value."""
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))
