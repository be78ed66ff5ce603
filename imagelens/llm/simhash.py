"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002; Manku et al. 2007)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count

from imagelens.llm.documents import deduplicate_by_doc_id
from imagelens.llm.hamming import BITS, find_hamming_edges
from imagelens.llm.text import iter_utf8_bytes
from imagelens.plans.components import connected_components
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
# Process shingles in batches small enough that the per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the full text's SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words joined by spaces, weighted by its frequency. Shorter text forms a single shingle. Null or blank text gives 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.lower().split(), shingle_words)
            for value in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return arrow_udf(simhash, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and `component_id` is
    the smallest id in the connected component. Text is never truncated, and tied fingerprint bits resolve to 0.
    Null and blank texts all have fingerprint 0, so they form one group. Rows with a null id are connected like any
    other, but never supply the component id. Duplicate rows produce duplicate results, empty input produces empty
    output, and other columns are ignored.

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs no more than one document.
    """
    fingerprints_df = materialize_parquet(
        docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    distinct_df = materialize_parquet(distinct_df)
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance),
        "node",
        "root",
        distinct_df.count(),
    )
    members_df = roots_df.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    duplicates_df = distinct_df.join(members_df, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates_df = materialize_parquet(
        duplicates_df.selectExpr(
            "fingerprint", "coalesce(root, fingerprint) AS root", "first"
        )
    )
    components_df = lookup(
        duplicates_df,
        duplicates_df.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    joined_df = lookup(
        fingerprints_df,
        components_df.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return joined_df.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate group, unchanged.

    Rows with a null id are dropped, and the rest are deduplicated by id first.
    """
    docs = deduplicate_by_doc_id(docs)
    duplicates_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("doc_id != component_id")
    return lookup(
        docs, duplicates_df.select("doc_id"), ["doc_id"], "left_anti", wide=True
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shifted_words = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
