"""Co-partition the probes and entries of hash buckets into tiles of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if

from imagelens.plans.joins import lookup


def assign_tiles(df: DataFrame, member_col: str, tile_size: int) -> DataFrame:
    """Map (bucket, `member_col`, is_probe) rows to (tile, `member_col`, is_probe), salting oversized buckets.

    Each probe-entry pair in a bucket shares exactly one tile. A tile holds at most roughly `tile_size`
    probes and `tile_size` entries.
    """
    df = df.select("bucket", member_col, "is_probe")
    part_counts = df.groupBy("bucket").agg(
        ceil(count_if(~col("is_probe")) / tile_size).alias("entry_parts"),
        ceil(count_if("is_probe") / tile_size).alias("probe_parts"),
    )
    joined = lookup(
        df, part_counts.filter("entry_parts > 1 OR probe_parts > 1"), ["bucket"], "left"
    )
    joined = joined.fillna(1, ["entry_parts", "probe_parts"]).filter(
        "entry_parts > 0 AND probe_parts > 0"
    )
    salted = joined.selectExpr(
        "*",
        f"pmod(xxhash64({member_col}), if(is_probe, probe_parts, entry_parts)) AS own",
        "explode(sequence(0L, if(is_probe, entry_parts, probe_parts) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(bucket, if(is_probe, other, own), if(is_probe, own, other)) AS tile"
    )
    return salted.selectExpr(tile_expr, member_col, "is_probe")


def map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to batches of complete tiles, with entries sorted before probes within each tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffered = pa.concat_batches([*pending, batch])
            tile_ids = buffered["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            pending = [buffered.slice(last_tile_start)]
            if last_tile_start:
                yield from kernel(buffered.slice(0, last_tile_start))
        for buffered in pending:
            yield from kernel(buffered)

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
        .mapInArrow(process_partition, schema)
    )
