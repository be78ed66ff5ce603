"""Tests for highest-quotient apportionment, per-source word targets and applying the mixing plan."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from imagelens.llm import queries
from imagelens.llm.apportionment import (
    capped_share_expr,
    allocate_capped_shares,
    sainte_lague,
    with_seats,
)
from imagelens.llm.mixing import mix_sources, plan_mix
from imagelens.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import read_rows

WEIGHTS_AND_CAPS = st.lists(
    st.tuples(st.integers(0, 40), st.integers(0, 60)), min_size=1, max_size=7
)


def reshared(total: float, weights: list[float], caps: list[float]) -> list[float]:
    capped = {party for party, weight in enumerate(weights) if not weight}
    caps = [cap if weight else 0 for weight, cap in zip(weights, caps, strict=True)]
    while True:
        remaining, weight = total - sum(caps[p] for p in capped), sum(
            w for p, w in enumerate(weights) if p not in capped
        )
        shares = [
            caps[p] if p in capped else remaining * w / weight
            for p, w in enumerate(weights)
        ]
        if not (
            over_cap := {
                party for party, share in enumerate(shares) if share > caps[party]
            }
        ):
            return shares
        capped |= over_cap


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    targets = dict(
        zip(
            sources,
            reshared(sizes.total(), weights, [3 * sizes[s] for s in sources]),
            strict=True,
        )
    )
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, rel=0.005, abs=1)


def make_numbered_text(doc_id: int, n_words: int) -> str:
    return " " + "".join(
        f"{doc_id}w{i}{' ' if i % 7 else chr(10)}" for i in range(n_words)
    )


@given(st.integers(0, 200), WEIGHTS_AND_CAPS)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, (votes, cap) in enumerate(parties)
            if votes and allocated[party] < cap
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * allocated[party] + 1
                    ),
                )
            ] += 1
    assert sainte_lague(seats, *np.array(parties).T).tolist() == allocated


@given(st.integers(0, 200), WEIGHTS_AND_CAPS)
def test_excess_is_redistributed_until_no_share_exceeds_its_cap(total, parties):
    weights, caps = map(list, zip(*parties, strict=True))
    assert allocate_capped_shares(total, weights, caps).tolist() == pytest.approx(
        reshared(total, weights, caps)
    )


def test_sainte_lague_scales_to_trillions_of_seats():
    assert sainte_lague(8 * 10**12, [5, 2, 1], [10**15] * 3).tolist() == [
        5 * 10**12,
        2 * 10**12,
        10**12,
    ]


@pytest.mark.parametrize("seats", [7, 700, 10**12])
def test_spark_apportionment_matches_numpy(crowded_spark, seats):
    weights = np.resize([5.0, 2.0, 1.0, 0.0, 0.1], 60)
    caps = np.arange(60) * 37 % 50
    rows = list(zip(range(60), weights, caps, strict=True))
    parties = create_literal_df(
        crowded_spark, rows, "party bigint, weight double, cap bigint"
    )
    actual = sorted(
        with_seats(parties, seats)
        .select("party", "seats", capped_share_expr(parties, seats))
        .collect()
    )
    assert [row[1] for row in actual] == sainte_lague(seats, weights, caps).tolist()
    assert [row[2] for row in actual] == pytest.approx(
        allocate_capped_shares(seats, weights, caps)
    )


def test_plan_meets_targets_with_thousands_of_sources(spark):
    rows = [
        (
            doc_id,
            make_numbered_text(doc_id, 1 + doc_id % 70),
            None,
            f"host{doc_id % 2500}",
        )
        for doc_id in range(3000)
    ]
    assert_meets_targets(
        plan_mix(table(spark, "documents", rows), queries.SOURCE_WEIGHTS).collect(),
        rows,
    )


def test_plan_meets_targets_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_plan_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, crowded_spark
):
    rows = [
        (doc_id, make_numbered_text(doc_id, 10 + doc_id % 90), None, "hot")
        for doc_id in range(300)
    ]
    rows += [(400 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (500, make_numbered_text(500, 60_000), None, "￿"),
        (501, "a b", None, "😀"),
        (502, None, None, "Mute"),
    ]
    rows += [
        (None, make_numbered_text(1, 2000), None, ""),
        *[(503, make_numbered_text(503, 3000), None, "")] * 2,
    ]
    plan = plan_mix(
        add_conflicting_columns(table(spark, "documents", rows)), queries.SOURCE_WEIGHTS
    ).collect()
    assert_meets_targets(plan, rows)
    assert all(
        sum(piece.length * piece.copies for piece in row.pieces) == row.taken
        for row in plan
    )
    reordered_plan = plan_mix(
        table(crowded_spark, "documents", rows[::-1]), queries.SOURCE_WEIGHTS
    ).collect()
    assert sorted(map(str, reordered_plan)) == sorted(map(str, plan))


def test_mixed_output_contains_planned_words(spark):
    rows = [
        (doc_id, make_numbered_text(doc_id, 400), "aa", "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    docs = add_conflicting_columns(
        table(
            spark,
            "documents",
            [*rows, rows[0], (None, "lost", "aa", "a"), (99, None, "aa", "a")],
        )
    )
    mixed = mix_sources(docs, {"a": 5, "b": 1}, seed=1)
    assert mixed.columns == [*docs.columns, "first_word", "copy", "taken"]
    sampled_words, word_counts = Counter(), Counter()
    for row in mixed.collect():
        original = rows[row.doc_id][1]
        assert (
            split_words(row.text)
            == split_words(original)[row.first_word : row.first_word + row.taken]
        )
        assert (row.text == original) == (row.taken == 400)
        assert (row.n_chars, row["size"]) == (len(row.text), "mine")
        sampled_words[row.source] += row.taken
        word_counts.update((row.source, word) for word in split_words(row.text))
    assert dict(sampled_words) == pytest.approx({"a": 20_000, "b": 4000}, abs=8)
    assert 0 < mixed.filter("taken < 400").count() < 10
    assert {(source, count) for (source, _), count in word_counts.items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a")]])
def test_plan_allocates_nothing_when_input_has_no_words(spark, rows):
    docs = table(spark, "documents", rows)
    assert [row[:5] for row in plan_mix(docs, queries.SOURCE_WEIGHTS).collect()] == [
        (1, 0, 0, 0, 0)
    ] * len(rows)
