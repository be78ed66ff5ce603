"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are hash-partitioned into shards, concatenated in a seeded order and split into blocks. The
block budget is apportioned across sources, then across each source's shards. A shard fills its quota by reading its
blocks in a second seeded order, wrapping around if needed. Planning shuffles only word counts, never text, and
sources stay in a DataFrame, so it scales to one source per host in a crawl.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from imagelens.llm.apportionment import capped_share_expr, sainte_lague, with_seats
from imagelens.llm.documents import deduplicate_by_doc_id
from imagelens.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, words
from imagelens.plans.joins import lookup, unique_column_names
from imagelens.plans.lineage import materialize, materialize_parquet
from imagelens.plans.ordering import with_rank
from imagelens.sources.tables import create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]

# The block size is reduced until the lowest-weight source's share of the budget spans this many blocks.
_MIN_BLOCKS = 512
# Blocks are sampled in contiguous runs of roughly this many words, so that few documents are split.
_RUN_WORDS = 8192


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build a deterministic plan of which word spans to sample from `docs` (doc_id, text, source), and how often.

    `weights` is either a mapping of source to weight (missing sources get 0), or a sequence cycled over the sources
    in code point order, nulls last. The total word budget is `budget` times the corpus word count. A source's target
    is capped at `max_passes` times its size, and the excess is redistributed. Blocks have at most `block_words` words.

    Returns one row per input row: doc_id, size (word count), source_size, target, taken (sampled words, including
    repeats), source and `pieces`, the sampled chunks as (first, length, copies) with a 0-based `first`. Null text has
    size 0, and a null source is treated as its own source. Rows with null or duplicate IDs are separate documents.
    Long documents span multiple blocks, and apportionment ties go to the earlier source. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source"))
    sizes_df = materialize_parquet(
        docs.select(
            "doc_id",
            source_key.alias("origin"),
            size(words("text")).cast("long").alias("size"),
        )
    )
    sources_df, block_words = _compute_source_quotas(
        _assign_source_weights(sizes_df, weights), budget, max_passes, block_words
    )
    sharded_df = lookup(sizes_df, sources_df, ["origin"]).withColumn(
        "lot", xxhash64("doc_id", lit(seed))
    )
    sharded_df = sharded_df.withColumn("shard", pmod("lot", "n_shards"))
    sharded_df = lookup(
        sharded_df,
        _compute_shard_quotas(sharded_df, max_passes, block_words),
        ["origin", "shard"],
    )
    plan_df = _select_blocks(
        sharded_df, block_words * max(_RUN_WORDS // block_words, 1), seed
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source", "pieces"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed corpus, with one row per copy of each sampled chunk. `options` are passed to `plan_mix`.

    Rows keep the columns of `docs`, with `text` sliced to the chunk, and `n_chars`, `first_word`, `copy` (1-based) and
    `taken` (the chunk's word count) added or replaced. A document sampled in full keeps its exact text. Documents are
    deduplicated by ID, and those with no words or a null ID are dropped.
    """
    docs = deduplicate_by_doc_id(docs)
    (temp_name,) = unique_column_names([docs], "_mix")
    plan_df = plan_mix(docs, weights, **options).filter("taken > 0")
    plan_df = plan_df.select("doc_id", struct("size", "pieces").alias(temp_name))
    mix = col(temp_name)
    chunks_df = docs.join(plan_df, "doc_id").select(
        docs["*"],
        explode(_replicate_chunks(mix["pieces"], mix["size"])).alias(temp_name),
    )
    text_cols = {"text": mix["text"], "n_chars": length(mix["text"]).cast("long")}
    return chunks_df.withColumns(
        {
            **text_cols,
            "first_word": mix["first"],
            "copy": mix["copy"],
            "taken": mix["length"],
        }
    ).drop(temp_name)


def _replicate_chunks(chunks: Column, n_words: Column) -> Column:
    """Return an array with one entry per copy of each chunk, adding its slice of `text` and its copy number."""
    text = col("text")

    def slice_chunks(spaced_words: Column) -> Column:
        def with_text(chunk: Column) -> Column:
            chunk_words = F.slice(
                spaced_words,
                chunk["first"].cast("int") + 1,
                chunk["length"].cast("int"),
            )
            return chunk.withField(
                "text",
                when(chunk["length"] < n_words, array_join(chunk_words, "")).otherwise(
                    text
                ),
            )

        return transform(chunks, with_text)

    def replicate(chunk: Column) -> Column:
        copy_numbers = sequence(lit(1), chunk["copies"].cast("int"))
        return transform(
            copy_numbers, lambda copy_number: chunk.withField("copy", copy_number)
        )

    # Bind the tokens to a lambda argument so the text is tokenised once for all chunks, and only if it needs slicing.
    tokens = when(
        get(chunks, 0)["length"] < n_words,
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
    )
    return flatten(
        transform(flatten(transform(array(tokens), slice_chunks)), replicate)
    )


def _assign_source_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's word count, document count and weight. `party` is its 1-based rank in code point order."""
    sources_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources_df = with_rank(
        sources_df,
        [],
        [isnull("origin.source"), coalesce("origin.source", lit(""))],
        "party",
    )
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sizes_df.sparkSession, rows, "source string, weight double"
        )
        weighted_df = lookup(
            sources_df,
            weights_df.select(struct("source").alias("origin"), "weight"),
            ["origin"],
            "left",
        )
    else:
        weight_index = expr(f"int((party - 1) % {len(weights)})")
        weighted_df = sources_df.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        )
    return materialize(weighted_df.fillna({"weight": 0.0}))


def _compute_source_quotas(
    sources_df: DataFrame, budget: float, max_passes: int, block_words: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each source's word target, block quota and shard count, and the block size in words."""
    min_share_expr = (
        "try_divide(min(nullif(weight, 0)), sum(cast(weight AS decimal(38, 18))))"
    )
    n_words, min_share = sources_df.selectExpr(
        "coalesce(sum(source_size), 0)", min_share_expr
    ).first()
    target_words = budget * n_words
    if min_share:
        block_words = int(
            np.clip(target_words * min_share / _MIN_BLOCKS, 1, block_words)
        )

    word_caps_df = sources_df.withColumn("cap", max_passes * col("source_size"))
    targets_df = word_caps_df.withColumn(
        "target", capped_share_expr(word_caps_df, target_words)
    )
    targets_df = targets_df.withColumn("used_up", expr("target >= cap"))
    block_caps_df = targets_df.withColumn(
        "cap", expr(f"(cap + {block_words} - 1) div {block_words}")
    )
    # A source that reaches its cap ends in a partial block, which must not cost the other sources a full block.
    sum_exprs = (
        "sum(cap) FILTER (WHERE used_up)",
        "sum(cast(target AS decimal(38, 9))) FILTER (WHERE NOT used_up)",
    )
    capped_blocks, uncapped_words = (
        value or 0 for value in block_caps_df.selectExpr(*sum_exprs).first()
    )
    quotas_df = with_seats(
        block_caps_df, capped_blocks + round(uncapped_words / block_words)
    )
    # Shard count and shard size both grow with the square root of the source's document count.
    n_shards_expr = "ceil(sqrt(n_docs) / 4) AS n_shards"
    return (
        quotas_df.selectExpr(
            "origin", "source_size", "target", "seats AS source_blocks", n_shards_expr
        ),
        block_words,
    )


def _compute_shard_quotas(
    sharded_df: DataFrame, max_passes: int, block_words: int
) -> DataFrame:
    """Compute each shard's block quota, expressed as full passes over the shard plus a remainder in words."""

    def apportion(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        sizes = shards["size"].to_numpy()
        blocks = sainte_lague(
            shards["source_blocks"][0].as_py(),
            sizes,
            -(-max_passes * sizes // block_words),
        )
        passes, remainder = np.divmod(
            np.minimum(blocks * block_words, max_passes * sizes), np.maximum(sizes, 1)
        )
        return pa.table(
            {
                "origin": shards["origin"],
                "shard": shards["shard"],
                "passes": passes,
                "rest": remainder,
            }
        )

    shard_sizes_df = sharded_df.groupBy("origin", "source_blocks", "shard").agg(
        F.sum("size").alias("size")
    )
    schema = "origin struct<source: string>, shard bigint, passes bigint, rest bigint"
    return shard_sizes_df.groupBy("origin").applyInArrow(apportion, schema)


def _select_blocks(sharded_df: DataFrame, run_words: int, seed: int) -> DataFrame:
    """Add `taken` and `pieces`. All windows and aggregations stay within a shard, so only one shuffle is needed."""
    shard_window = Window.partitionBy("origin", "shard")
    running_frame = Window.unboundedPreceding, Window.currentRow
    doc_window = shard_window.orderBy("lot", "doc_id", "size")
    offsets_df = sharded_df.withColumns(
        {
            "place": row_number().over(doc_window),
            "stop": F.sum("size").over(doc_window.rowsBetween(*running_frame)),
        }
    ).withColumn("start", expr("stop - size"))
    runs_expr = (
        f"sequence(start div {run_words}, greatest(stop - 1, start) div {run_words})"
    )
    chunks_df = offsets_df.withColumn("run", explode(expr(runs_expr)))
    chunks_df = chunks_df.withColumn(
        "first", expr(f"greatest(run * {run_words} - start, 0)")
    )
    chunks_df = chunks_df.withColumn(
        "length", expr(f"least((run + 1) * {run_words}, stop) - start - first")
    )
    sampling_window = shard_window.orderBy(
        xxhash64("origin", "shard", "run", lit(seed)), "run", "place"
    ).rowsBetween(*running_frame)
    preceding_words = F.sum("length").over(sampling_window) - col("length")
    chunks_df = chunks_df.withColumn(
        "extra", least("length", greatest(col("rest") - preceding_words, lit(0)))
    )

    extra_chunks = sort_array(
        collect_list(
            expr("if(extra > 0, struct(first, extra AS length, 1L AS copies), null)")
        )
    )
    docs = chunks_df.groupBy(
        "origin", "shard", "place", "doc_id", "size", "source_size", "target", "passes"
    )
    docs = docs.agg(F.sum("extra").alias("extra"), extra_chunks.alias("extras"))
    full_doc_expr = (
        "struct(0L AS first, size AS length, passes + if(extra = size, 1, 0) AS copies)"
    )
    chunks_expr = f"concat(filter(extras, piece -> extra < size), filter(array({full_doc_expr}), piece -> piece.copies * size > 0))"
    return docs.withColumns(
        {"taken": expr("passes * size + extra"), "pieces": expr(chunks_expr)}
    )
