"""Skew-resistant joins that broadcast a table only after checking its size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    desc,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from imagelens.plans.lineage import materialize
from imagelens.sources.tables import create_literal_df

BROADCAST_BYTES_SETTING = "spark.imagelens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8

# The join key bitmap consists of Spark's 4 KB blocks. It is capped at 32 MB because several copies are held in
# memory while a broadcast is built. A saturated bitmap only passes more false positives to the exact join.
_BLOCK_BITS = 1 << 15
_MAX_BLOCKS = 1 << 13
_BITS_PER_KEY = 128


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    wide: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` that has only a few rows per join key.

    The table is materialized first and broadcast if its estimated size is small enough; otherwise the hot keys
    of `rows` are salted. Without join keys, the table must have at most one row, whose values are added as
    literal columns. `how` is inner, left, left_semi or left_anti; the last two preserve column order.

    Set `wide` for rows that are expensive to shuffle, such as pixel data. A bitmap of the table's keys then
    filters out non-matching rows before the shuffle. For left and anti joins, this scans `rows` twice.
    """
    if not keys:
        return _join_as_literals(rows, table, how)
    table = materialize(table)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        table = table.select(*keys)
    n_keys, size_bytes = _estimate_table_size(table)
    if size_bytes <= _broadcast_limit(rows):
        joined = rows.join(broadcast(table), list(keys), how)
    elif wide:
        joined = _prefiltered_join(rows, table, keys, how, n_keys)
    else:
        joined = _salted_join(rows, table, keys, how)
    return joined.select(*_quoted_columns(rows)) if is_semi_or_anti else joined


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `table`, plus some false positives. Never shuffles `rows`, regardless of table size."""
    table = materialize(table.select(*keys))
    return _split_by_bitmap(rows, table, keys, table.count())[0]


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `dropDuplicates` on non-null keys, for rows that are expensive to shuffle but cheap to rescan.

    Duplicates are detected from the key columns alone. If their keys can be broadcast, only duplicates are shuffled.
    """
    duplicate_keys = materialize(
        rows.select(*keys).groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    _, size_bytes = _estimate_table_size(duplicate_keys)
    if size_bytes == 0:
        return rows
    if size_bytes > _broadcast_limit(rows):
        return rows.dropDuplicates(list(keys))
    unique, duplicates = (
        rows.join(broadcast(duplicate_keys), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(list(keys))).select(
        *_quoted_columns(rows)
    )


def unique_column_names(dfs: Sequence[DataFrame], *names: str) -> list[str]:
    """Prefix lower-case helper column `names` with underscores as needed to avoid collisions with columns in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while existing_names.intersection(names):
        names = [f"_{name}" for name in names]
    return list(names)


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def _estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the table's row count and estimated broadcast size in bytes."""
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return tuple(
        table.selectExpr(
            "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()
    )


def _join_as_literals(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} lookup needs keys")
    table_rows = table.take(2)
    if len(table_rows) > 1:
        raise ValueError("A lookup without keys needs a table of at most one row")
    values = table_rows[0].asDict() if table_rows else {}
    literals = {
        field.name: lit(values.get(field.name)).cast(field.dataType)
        for field in table.schema
    }
    joined = rows.withColumns(literals)
    return joined if table_rows or how == "left" else joined.limit(0)


def _prefiltered_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, n_keys: int
) -> DataFrame:
    candidates, unmatched = _split_by_bitmap(rows, table, keys, n_keys)
    joined = _salted_join(materialize(candidates), table, keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_bitmap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_keys: int
) -> list[DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a bitmap of the table's key hashes."""
    n_blocks = min(max(math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS), 1), _MAX_BLOCKS)
    position_col, block_col, bitmap_col = unique_column_names(
        [rows, table], "_place", "_block", "_key_bitmap"
    )
    position = pmod(_key_hash(rows, keys), lit(n_blocks * _BLOCK_BITS))
    block = floor(col(position_col) / _BLOCK_BITS)
    bit = col(position_col) % _BLOCK_BITS
    blocks = table.select(position.alias(position_col)).groupBy(block.alias(block_col))
    bitmap = materialize(blocks.agg(bitmap_construct_agg(bit).alias(bitmap_col)))

    joined = rows.withColumn(position_col, position).join(
        broadcast(bitmap), block == col(block_col), "left"
    )
    byte = conv(
        F.hex(substring(bitmap_col, (bit / 8).cast("int") + 1, lit(1))), 16, 10
    ).cast("int")
    # Null-safe equality preserves the outer join, so Spark does not add a null filter that would recompute the key.
    is_set = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    return [
        joined.filter(condition).select(*_quoted_columns(rows))
        for condition in (is_set, ~is_set)
    ]


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join that salts each hot key into buckets of about half an average shuffle partition.

    This limits hot keys and their replicated table rows to a few per partition, regardless of data size.
    """
    spark = rows.sparkSession
    key_hash = _key_hash(rows, keys)
    n_buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The rollup's grand total has a null hash and sorts first.
    counts = (
        rows.select(key_hash.alias("hash"))
        .rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
    )
    total, *top_keys = counts.limit(n_buckets + 1).collect() or [(None, 0)]
    salt_counts = [
        (key, math.ceil(n * n_buckets / total[1]))
        for key, n in top_keys
        if n * n_buckets > total[1]
    ]
    if not salt_counts:
        return rows.join(table.hint("merge"), list(keys), how)

    hash_col, n_salts_col, salt_col = unique_column_names(
        [rows, table], "_hash", "_parts", "_salt"
    )
    hot_keys = broadcast(
        create_literal_df(spark, salt_counts, f"{hash_col} bigint, {n_salts_col} int")
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(hot_keys, key_hash == col(hash_col), "left")
        return df.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    replicated = add_salt(table, explode(sequence(lit(0), n_salts - 1))).hint("merge")
    # Salt by input partition ID rather than randomly, so a row gets the same salt when its task is retried.
    return (
        add_salt(rows, spark_partition_id() % n_salts)
        .join(replicated, [*keys, salt_col], how)
        .drop(salt_col)
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash a nullable or composite join key. Hashes are type-sensitive, so both sides use the types of `rows`."""
    return xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
