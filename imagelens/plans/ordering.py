"""Ranks, running totals and sorted lists over groups too large for one task.

A window function processes each group in a single task. This module range-partitions the sort key into slices
of similar size, sorts each slice independently, and combines the results using a small table of slice offsets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    from_json,
    get,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize

SLICE_KEYS_SETTING = "spark.imagelens.sliceKeys"
_DEFAULT_SLICE_KEYS = 50_000
_MAX_BOUNDARIES = (1 << 15) - 1
# Oversampling keys and using every nth one as a boundary balances the slice sizes.
_SAMPLES_PER_BOUNDARY = 8

SLICE = "_slice"


def with_slices(
    df: DataFrame, by: Sequence[str], sort_cols: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add the SLICE column, a struct of the group keys and a range index over ascending `sort_cols`.

    Also returns the number of ranges. Boundaries come from a hash-based sample of the distinct keys, so each
    range holds about `spark.imagelens.sliceKeys` keys. Once the boundary limit is reached, slices grow
    instead. A row's slice depends only on its key, so it is deterministic across task retries.
    """
    # The order of groups does not matter, and comparing hashes is much cheaper than comparing group keys.
    keyed = df.withColumn(
        "_key", _sort_key([xxhash64(*by), *sort_cols] if by else sort_cols)
    )
    boundaries = _sample_boundaries(keyed.select("_key"))
    key_type = keyed.schema["_key"].dataType.toNullable()
    keyed = keyed.withColumns({"_key": col("_key").cast(key_type), "_index": lit(0)})
    # Binary search for the number of boundaries at or below the key, one bit per step. Unrolling it into
    # plain projections allows whole-stage code generation, which a loop over an array would not.
    for bit in reversed(range(max(len(boundaries).bit_length(), 1))):
        pivots = from_json(
            lit(f"[{','.join(boundaries[(1 << bit) - 1 :: 2 << bit])}]"),
            ArrayType(key_type),
        )
        index_bit = when(get(pivots, "_index") <= col("_key"), 1).otherwise(0)
        keyed = keyed.withColumn("_index", expr("2 * _index") + index_bit)
    return (
        keyed.select(*df.columns, struct(*by, "_index").alias(SLICE)),
        len(boundaries) + 1,
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
    with_next: bool = False,
) -> DataFrame:
    """Compute cumulative sums of integer columns by ascending `sort_cols`, which must be unique within a group.

    For each `x` in `sum_cols`, adds `x_running` (the sum through the current row) and `x_total` (the group total).
    `with_next` adds a `next` struct with the following row's values, which is null for the last row of a group.
    """
    sliced, n_slices = with_slices(materialize(df), by, sort_cols)
    window = Window.partitionBy(SLICE).orderBy(*sort_cols)
    totals = _window_sums(sum_cols, window)
    next_values = lead(struct(*sum_cols)).over(window)
    if n_slices > 1:
        sliced = lookup(
            sliced, _slice_offsets(sliced, by, sort_cols, sum_cols, with_next), [SLICE]
        )
        totals = {
            name: slice_sum + col(f"_{name}") for name, slice_sum in totals.items()
        }
        next_values = coalesce(next_values, "_next")
    new_columns = {**totals, "next": next_values} if with_next else totals
    return sliced.select(
        *df.columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_rank(
    df: DataFrame, by: Sequence[str], sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group by ascending `sort_cols`, which must be unique within a group."""
    ranked = running_totals(df.withColumn("_one", lit(1)), by, sort_cols, ["_one"])
    return ranked.select(*df.columns, col("_one_running").alias(output_col))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], sort_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with a `rank` column. Each task emits at most `n` rows per group."""
    if not by:
        entry = struct(
            _sort_key(sort_cols).alias("key"), struct(*df.columns).alias("row")
        )
        top_rows = (
            df.orderBy(*sort_cols)
            .limit(n)
            .agg(sort_array(collect_list(entry)).alias("entries"))
        )
        return top_rows.select(posexplode("entries.row")).selectExpr(
            "col.*", "pos + 1 AS rank"
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def collect_sorted_distinct(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's distinct `value_col` values into a sorted array, for outputs that require a list.

    Slices of a large group are deduplicated and sorted in separate tasks, then concatenated.
    Each group produces one row, so the job fails if an array exceeds Spark's 2 GB limit for a single value.
    """
    sliced, n_slices = with_slices(df, by, [value_col])
    sorted_values = sort_array(collect_set(value_col)).alias(output_col)
    if n_slices == 1:
        return df.groupBy(*by).agg(sorted_values)
    sorted_runs = sliced.groupBy(*by, SLICE).agg(sorted_values)
    return sorted_runs.groupBy(*by).agg(
        flatten(sort_array(collect_list(output_col))).alias(output_col)
    )


def _sort_key(sort_cols: Sequence[Column | str]) -> Column:
    columns = (
        col(column) if isinstance(column, str) else column for column in sort_cols
    )
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def _sample_boundaries(keys: DataFrame) -> list[str]:
    """Sample a bounded number of roughly evenly spaced distinct keys, returned as JSON in ascending order."""
    keys_per_slice = int(
        keys.sparkSession.conf.get(SLICE_KEYS_SETTING, str(_DEFAULT_SLICE_KEYS))
    )
    candidates = keys.filter(
        f"xxhash64(_key) % {math.ceil(keys_per_slice / _SAMPLES_PER_BOUNDARY)} = 0"
    ).distinct()
    sample = candidates.orderBy(xxhash64("_key")).limit(
        _MAX_BOUNDARIES * _SAMPLES_PER_BOUNDARY
    )
    boundaries = f"filter(sort_array(collect_list(_key)), (key, place) -> (place + 1) % {_SAMPLES_PER_BOUNDARY} = 0)"
    return sample.selectExpr(f"transform({boundaries}, cut -> to_json(cut))").first()[0]


def _window_sums(sum_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{column}_{suffix}": F.sum(column).over(frame)
        for column in sum_cols
        for suffix, frame in frames.items()
    }


def _slice_offsets(
    sliced: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
    with_next: bool,
) -> DataFrame:
    """Compute offsets from per-slice `_window_sums` to group-level sums, and optionally the next slice's first row."""
    summaries = sliced.groupBy(*by, SLICE).agg(
        *(F.sum(column).alias(column) for column in sum_cols),
        min_by(struct(*sum_cols), _sort_key(sort_cols)).alias("_first"),
    )
    # These windows process one row per slice, so their size is capped by the boundary limit.
    window = Window.partitionBy(*by).orderBy(SLICE)
    output_cols = [
        (window_sum - col(column)).alias(f"_{name}")
        for column in sum_cols
        for name, window_sum in _window_sums([column], window).items()
    ]
    if with_next:
        output_cols.append(lead("_first").over(window).alias("_next"))
    return summaries.select(SLICE, *output_cols)
