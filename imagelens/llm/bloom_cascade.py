"""A Bloom filter cascade for exact membership tests over a universe of keys known at build time.

The first filter holds the member keys, the second the non-members that match the first, the third the members that match
the second, and so on until no false positives remain (Larisch et al., "CRLite", 2017). Keys are 16-byte hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from imagelens.llm.models import broadcast_model
from imagelens.llm.totals import aggregate_array
from imagelens.plans.lineage import materialize_parquet

# The increment and multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level. Hashes are salted with `depth`, so levels are independent."""

    depth: int
    n_hashes: int
    n_bytes: int
    bits: np.ndarray | None = None

    def positions(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each hash function, yield the byte index and bit mask of every key."""
        for hash_index in range(self.n_hashes):
            salt = np.uint64((self.depth * 64 + hash_index + 1) * _GAMMA % (1 << 64))
            bit_index = _mix(_mix(keys[:, 0] + salt) + keys[:, 1]) % np.uint64(
                8 * self.n_bytes
            )
            yield (bit_index >> 3).astype(np.intp), (1 << (bit_index & 7)).astype(
                np.uint8
            )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is True for every inserted key and may include false positives."""
        return np.all(
            [self.bits[byte_index] & mask for byte_index, mask in self.positions(keys)],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters where even depths hold members and odd depths hold false-positive non-members."""

    levels: tuple[BloomFilter, ...]

    def contains(self, hashes: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it matches an odd number of levels before its first miss."""
        keys = _to_uint64_pairs(hashes)
        is_member = np.zeros(len(keys), bool)
        matching_indices = np.arange(len(keys))
        for level in self.levels:
            matching_indices = matching_indices[level.passes(keys[matching_indices])]
            is_member[matching_indices] ^= True
        return is_member


def estimate_cascade_bytes(
    n_members: int, n_non_members: int, error_rate: float
) -> int:
    """Estimate an upper bound on the `build_cascade` result size, given that later levels shrink geometrically."""
    first_level_bytes = _create_empty_filter(
        0,
        max(n_members, 1),
        _first_level_error_rate(n_members, n_non_members, error_rate),
    ).n_bytes
    return first_level_bytes + math.ceil(
        2
        * _create_empty_filter(1, max(n_members, 1), error_rate).n_bytes
        / (1 - error_rate)
    )


def build_cascade(
    members: DataFrame, non_members: DataFrame, error_rate: float
) -> BloomCascade:
    """Build a cascade that distinguishes `members` from `non_members`.

    The inputs must be disjoint, have a `key` column and be cheap to rescan. Executors set the bits and find each
    level's false positives; only the bit arrays are collected. Each level targets a false positive rate of
    `error_rate`, lowered for the first level if needed so that expected false positives do not outnumber members.
    """
    levels = []
    while n_keys := members.count():
        level_error_rate = (
            error_rate
            if levels
            else _first_level_error_rate(n_keys, non_members.count(), error_rate)
        )
        levels.append(
            _populate_filter(
                _create_empty_filter(len(levels), n_keys, level_error_rate), members
            )
        )
        members, non_members = _filter_matching_keys(non_members, levels[-1]), members
    return BloomCascade(tuple(levels))


def _first_level_error_rate(
    n_members: int, n_non_members: int, error_rate: float
) -> float:
    return min(error_rate, max(n_members, 1) / max(n_non_members, 1))


def _create_empty_filter(depth: int, n_keys: int, error_rate: float) -> BloomFilter:
    return BloomFilter(
        depth,
        max(round(-math.log2(error_rate)), 1),
        math.ceil(-n_keys * math.log2(error_rate) / math.log(2) / 8),
    )


def _populate_filter(level: BloomFilter, keys: DataFrame) -> BloomFilter:
    def set_bits(bits: np.ndarray, batch: pa.RecordBatch) -> None:
        for byte_index, mask in level.positions(_to_uint64_pairs(batch["key"])):
            np.bitwise_or.at(bits, byte_index, mask)

    return replace(
        level,
        bits=aggregate_array(keys, set_bits, (level.n_bytes,), np.uint8, np.bitwise_or),
    )


def _filter_matching_keys(keys: DataFrame, level: BloomFilter) -> DataFrame:
    broadcast_filter = broadcast_model(keys.sparkSession, level)

    def passes_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.passes(_to_uint64_pairs(hashes)))

    return materialize_parquet(keys.filter(arrow_udf(passes_filter, "boolean")("key")))


def _to_uint64_pairs(hashes: pa.Array) -> np.ndarray:
    fixed_width = hashes.cast(pa.binary(16))
    return np.frombuffer(
        fixed_width.buffers()[1],
        np.uint64,
        2 * len(fixed_width),
        16 * fixed_width.offset,
    ).reshape(-1, 2)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
