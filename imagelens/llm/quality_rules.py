"""Quality rules built from native Spark expressions (no Python UDFs): repetition metrics and a likelihood ratio.

The ratio compares two multinomials over hashed n-grams, one fitted on trusted documents and one on the raw corpus,
as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Instead of resampling, each
document's score is compared with a fixed threshold. The features are word unigrams, bigrams and two-character
suffixes, which capture trailing symbols and all-caps text even in words too rare to appear in the training data.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from imagelens.llm.text import WORD_PATTERN, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_PSEUDO_COUNTS = 4


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 8192,
    prior_share: float = 0.02,
) -> list[float]:
    """Estimate log(trusted probability / raw probability) per n-gram bucket from the `text` of both DataFrames.

    The trusted multinomial is smoothed with a few pseudo-counts per bucket, distributed like the raw one, and then
    interpolated with the raw one at weight `prior_share`. As a result, no ratio is below log(prior_share), and all
    ratios are 0 if the trusted documents contain no words.
    """
    trusted_counts = _bucket_counts(trusted_docs, buckets)
    raw_counts = _bucket_counts(raw_docs, buckets)
    total_pseudo_counts = _PSEUDO_COUNTS * buckets
    trusted_total = sum(trusted_counts) + total_pseudo_counts
    raw_total = sum(raw_counts) + buckets
    log_ratios = []
    for trusted_count, raw_count in zip(trusted_counts, raw_counts, strict=True):
        raw_prob = (raw_count + 1) / raw_total
        trusted_prob = (trusted_count + total_pseudo_counts * raw_prob) / trusted_total
        log_ratios.append(
            round(
                math.log(prior_share + (1 - prior_share) * trusted_prob / raw_prob), 4
            )
        )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = -0.3
) -> DataFrame:
    """Compute quality metrics and flags over the full `text` of each row. Only `doc_id` is passed through.

    - `n_words`, `word_chars` and `n_symbols` count words, their code points, and the characters #*$%&|<>.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts words in five-word windows that occur more than once, including the first occurrence.
    - `base_failed` is true if there are fewer than ten words, or more than 20% of them are in repeated windows.
    - `log_ratio` is the mean of `log_ratios` over the text's n-grams, or null if there are no words.
    - `kept` is true unless `base_failed` is true or `log_ratio` is strictly below `min_log_ratio`.

    Null text is treated as empty: its counts are 0 and it fails. Null ids are preserved, duplicate rows get
    identical results, and empty input produces empty output.
    """
    # Spark evaluates a lambda's body once per element, so pass arrays as arguments instead of referencing them in it.
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        "doc_id",
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    hashed_df = tokenized_df.select(
        "doc_id",
        size("words").alias("n_words"),
        length(concat_ws("", "words")).alias("word_chars"),
        "n_symbols",
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        transform("words", lambda word: xxhash64(word)).alias("singles"),
        transform("words", _suffix_hash).alias("endings"),
    )
    unigrams = col("singles")
    bigrams = col("pairs")
    fourgrams = col("fours")
    ngrams_df = hashed_df.withColumn(
        "pairs", _extend_ngram_hashes(unigrams, unigrams, 1)
    )
    ngrams_df = ngrams_df.withColumn("fours", _extend_ngram_hashes(bigrams, bigrams, 2))
    ngrams_df = ngrams_df.withColumn(
        "windows", _extend_ngram_hashes(fourgrams, unigrams, _WINDOW_WORDS - 1)
    )
    ratio_lookup = from_json(
        lit(json.dumps(list(log_ratios), separators=(",", ":"))), "array<double>"
    )
    features = concat(unigrams, bigrams, "endings")
    ratio_sum = aggregate(
        features,
        lit(0.0),
        lambda acc, x: acc + ratio_lookup[_bucket(x, len(log_ratios))],
    )
    metrics_df = ngrams_df.select(
        "doc_id",
        *(
            col(name).cast("long")
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
        ),
        _count_words_in_repeats(col("windows")).cast("long").alias("n_repeat_words"),
        try_divide(ratio_sum, 2 * size(unigrams) + size(bigrams)).alias("log_ratio"),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    passed = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """Count the n-grams in each hash bucket.

    No per-document grouping is needed, so words are exploded into rows first and hashed in generated code.
    """
    words_df = docs.select(words("text").alias("word"))
    next_words = F.slice("word", 2, size("word")).alias("following")
    unigram = xxhash64("word")
    suffix = _suffix_hash(col("word"))
    bigram = when(
        col("following").isNotNull(), xxhash64(unigram, xxhash64("following"))
    )
    ngrams_df = words_df.select(inline(arrays_zip("word", next_words))).select(
        explode(array(unigram, bigram, suffix))
    )
    counts = dict(ngrams_df.groupBy(_bucket(col("col"), buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _suffix_hash(word: Column) -> Column:
    """Hash a word's last two characters, inverting the bits to avoid colliding with an identical whole word."""
    return bitwise_not(xxhash64(substring(word, -2, 2)))


def _bucket(ngram_hash: Column, buckets: int) -> Column:
    return pmod(ngram_hash, lit(buckets)).cast("int")


def _extend_ngram_hashes(left: Column, right: Column, offset: int) -> Column:
    """Build longer n-gram hashes by combining each hash in `left` with the one `offset` words later in `right`."""
    count = greatest(size(right) - offset, lit(0))
    return zip_with(
        F.slice(left, 1, count),
        F.slice(right, offset + 1, count),
        lambda a, b: xxhash64(a, b),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting finds the duplicates in O(n log n)."""

    def map_sorted_pairs(items: Column, combine) -> Column:
        def combine_adjacent(arr: Column) -> Column:
            return zip_with(
                F.slice(arr, 1, size(arr) - 1), F.slice(arr, 2, size(arr) - 1), combine
            )

        # Bind the sorted array to a lambda argument so it is evaluated once despite being referenced four times.
        return flatten(transform(array(sort_array(items)), combine_adjacent))

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    duplicate_starts = map_sorted_pairs(
        indexed,
        lambda a, b: when(a["hash"] == b["hash"], array(a["start"], b["start"])),
    )
    increments = map_sorted_pairs(
        flatten(array_compact(duplicate_starts)),
        lambda a, b: least(b - a, lit(_WINDOW_WORDS)),
    )
    n_covered = aggregate(increments, lit(_WINDOW_WORDS), lambda acc, x: acc + x)
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)
