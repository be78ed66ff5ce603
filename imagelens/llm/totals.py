"""Distributed aggregation of DataFrame rows into fixed-size NumPy arrays."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_NUM_SEGMENTS = 256
_SEGMENT_SCHEMA = "start bigint, cells binary"


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate `df` into a zero-initialized array, updated in place by `accumulate(array, batch)` for each batch.

    Each partition builds a partial aggregate. These are split into segments, shuffled and combined with `merge`,
    so the driver collects at most one array's worth of data regardless of the number of partitions.
    """
    size = math.prod(shape)
    segment_size = max(math.ceil(size / _NUM_SEGMENTS), 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, dtype)
        for batch in batches:
            accumulate(acc.reshape(shape), batch)
        yield _serialize_segments(
            {
                start: acc[start : start + segment_size]
                for start in range(0, size, segment_size)
            }
        )

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = {}
        for batch in batches:
            for start, segment in _deserialize_segments(batch, dtype):
                segments[start] = merge(segments.get(start, 0), segment)
        yield _serialize_segments(segments)

    merged_df = (
        df.mapInArrow(aggregate_partition, _SEGMENT_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_segments, _SEGMENT_SCHEMA)
    )
    result = np.zeros(size, dtype)
    for start, segment in _deserialize_segments(merged_df.toArrow(), dtype):
        result[start : start + segment_size] = segment
    return result.reshape(shape)


def _serialize_segments(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        start: segment.tobytes() for start, segment in segments.items() if segment.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(nonzero, pa.int64()),
            "cells": pa.array(nonzero.values(), pa.binary()),
        }
    )


def _deserialize_segments(
    batch: pa.RecordBatch | pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for start, segment in zip(batch["start"], batch["cells"], strict=True):
        yield start.as_py(), np.frombuffer(segment.as_py(), dtype)
