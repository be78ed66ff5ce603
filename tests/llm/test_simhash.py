"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
import string

import numpy as np
import pytest
import xxhash

from imagelens.llm import hamming, queries, simhash
from imagelens.sources.tables import create_literal_df
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import read_rows


def fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def groups(fingerprints: dict[int, int], distance: int) -> list[set[int]]:
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    return brute_force.find_connected_components(
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= distance
    )


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return sorted(
        (doc_id, fingerprints[doc_id], min(group))
        for group in groups(fingerprints, 4)
        for doc_id in group
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = expected_rows(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    )
    actual = sorted(queries.simhash_groups(spark, sample_dir).collect())
    assert actual == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_handles_edge_case_and_long_texts_with_large_scale_query_plans(crowded_spark):
    long_text = prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "KAKI",
        "a b c",
        "A\tb\n c",
        long_text,
        f"{long_text} more words",
        prose(2, 900),
        f"ka {prose(2, 900)}",
    ]
    actual = simhash.find_near_duplicate_groups(
        add_conflicting_columns(make_documents_df(crowded_spark, texts))
    ).collect()
    assert sorted(
        (row[0], row[1] % (1 << 64), row[2]) for row in actual
    ) == expected_rows(dict(enumerate(texts)))


@pytest.mark.parametrize(
    ("distance", "n_partitions", "tile_rows"),
    [(4, None, 8), (1, None, 90), (4, 2, 150), (6, 3, 999)],
)
def test_hamming_edges_preserve_components_with_skewed_buckets_and_chains(
    spark, distance, n_partitions, tile_rows
):
    rng = random.Random(distance)

    def flip_bits(value: int, count: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_hashes = [rng.getrandbits(64) for _ in range(120)]
    clustered = [
        flip_bits(base_hashes[0], rng.randrange(12), range(0, 64, 2))
        for _ in range(300)
    ]
    clustered += [
        flip_bits(base_hashes[2 + i % 2], rng.randrange(7), range(14))
        for i in range(900)
    ]
    chain = itertools.accumulate(
        range(40), lambda value, _: flip_bits(value, distance), initial=base_hashes[1]
    )
    borderline = [
        flip_bits(value, distance + i % 2) for i, value in enumerate(base_hashes)
    ]
    fingerprints = {
        value - (value >> 63 << 64): value
        for value in (*base_hashes, *clustered, *chain, *borderline)
    }
    df = create_literal_df(
        spark, [[signed] for signed in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = hamming.find_hamming_edges(df, distance, n_partitions, tile_rows).collect()
    expected = [
        sorted(group) for group in groups(fingerprints, distance) if len(group) > 1
    ]
    assert sorted(map(sorted, brute_force.find_connected_components(edges))) == sorted(
        expected
    )


def test_radii_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1) ** 3
    radii = hamming.allocate_radii(costs)
    assert (radii.sum(axis=0) == 4 - 3 + 1).all()
    assert (radii == -1).any()
    feasible = [
        choice
        for choice in itertools.product(range(-1, 5), repeat=3)
        if sum(choice) == 2
    ]
    for query in range(200):
        total_costs = {
            choice: sum(costs[p, r, query] for p, r in enumerate(choice) if r >= 0)
            for choice in feasible
        }
        assert total_costs[tuple(radii[:, query])] == pytest.approx(
            min(total_costs.values())
        )


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    actual = hamming.group_bits(np.where(group_ids[:, None] == group_ids, -0.6, 0.1), 4)
    assert sorted(map(sorted, actual)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(any_spark):
    rows = [
        (5, prose(0), "aa"),
        (3, prose(0).upper()),
        *[(8, prose(1))] * 2,
        (None, prose(2)),
        (9, None),
        (7, ""),
    ]
    docs = add_conflicting_columns(table(any_spark, "documents", rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.collect()) == sorted(
        set(docs.filter("doc_id IN (3, 7, 8)").collect())
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = table(spark, "documents", [(None, "a"), (4, "a"), (4, "a"), (None, "b")])
    actual = (
        simhash.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (4, 4),
        (4, 4),
        (None, 4),
        (None, None),
    ]
    assert simhash.find_near_duplicate_groups(docs.limit(0)).collect() == []
