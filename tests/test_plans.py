"""Tests that the distributed primitives return exact results with both small-data and large-data plans."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from imagelens.plans.components import connected_components
from imagelens.plans.joins import deduplicate_by_key, prefilter_by_keys, lookup
from imagelens.plans.lineage import materialize, new_scratch_path, get_checkpoint_dir
from imagelens.plans.ordering import (
    SLICE,
    top_n_per_group,
    running_totals,
    collect_sorted_distinct,
    with_rank,
    with_slices,
)
from imagelens.plans.quantiles import QUARTILES, exact_quantiles
from imagelens.sources.tables import create_literal_df
from tests import brute_force
from tests.support import get_query_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("wide", [False, True])
def test_lookup_matches_plain_join(any_spark, how, wide):
    df = any_spark.range(0, 600, 1, 6).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END) AS key", "id"
    )
    lookup_df = any_spark.range(0, 300).selectExpr(
        "nullif(id DIV 2, 9) AS key", "id AS extra"
    )
    assert Counter(lookup(df, lookup_df, ["key"], how, wide).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(crowded_spark):
    filtered_df = prefilter_by_keys(
        crowded_spark.range(50_000), crowded_spark.range(0, 50_000, 50), ["id"]
    )
    n_kept, n_matching = filtered_df.selectExpr(
        "count(*)", "count_if(id % 50 = 0)"
    ).first()
    assert n_matching == 1000 <= n_kept < 2000


def test_prefilter_bounds_bitmap_size_and_keeps_all_matches_for_large_table(
    spark, monkeypatch
):
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    filtered_df = prefilter_by_keys(
        spark.range(-50_000, 50_000), spark.range(3_000_000), ["id"]
    )
    n_kept, n_matching = filtered_df.selectExpr("count(*)", "count_if(id >= 0)").first()
    assert n_matching == 50_000 <= n_kept < 51_000
    (bitmap_df,) = broadcast_dfs
    assert bitmap_df.selectExpr("sum(length(_key_bitmap))").first()[0] <= 32 << 20


def test_lookup_broadcasts_only_tables_below_size_threshold(spark, crowded_spark):
    broadcast_join_df, shuffle_join_df = (
        lookup(session.range(100), session.range(10), ["id"])
        for session in (spark, crowded_spark)
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)


def test_lookup_distributes_skewed_key_across_partitions(crowded_spark):
    skewed_df = crowded_spark.range(0, 900, 1, 9).selectExpr("1L AS id")
    partition_counts = (
        lookup(skewed_df, crowded_spark.range(10), ["id"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) > 1
    assert sum(row["count"] for row in partition_counts) == 900


def test_lookup_without_join_keys_allows_at_most_one_row(spark):
    df = spark.range(2)
    lookup_df = spark.range(7, 9).toDF("extra")
    assert lookup(df, lookup_df.limit(1), []).collect() == [(0, 7), (1, 7)]
    assert lookup(df, lookup_df.limit(0), []).collect() == []
    assert lookup(df, lookup_df.limit(0), [], "left").collect() == [
        (0, None),
        (1, None),
    ]
    with pytest.raises(ValueError, match="at most one row"):
        lookup(df, lookup_df, [])


@pytest.mark.parametrize("key", ["id", "greatest(id, 50)"])
def test_deduplicate_by_key_keeps_one_row_per_key(any_spark, key):
    df = any_spark.range(0, 100, 1, 4).selectExpr(
        f"string({key}) AS payload", f"{key} AS key"
    )
    assert sorted(deduplicate_by_key(df, ["key"]).collect()) == sorted(
        set(df.collect())
    )


def test_running_totals_accumulate_across_slices(any_spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), float(position), rng.randrange(9))
        for position in range(300)
    ]
    rows.append(("single", float("inf"), 4))
    totals_df = running_totals(
        create_literal_df(any_spark, rows, "g string, x double, n int"),
        ["g"],
        [-col("x")],
        ["n"],
        True,
    )
    actual = {
        (row.g, row.x): (row.n_running, row.n_total, row.next and row.next.n)
        for row in totals_df.collect()
    }
    expected = {}
    for group in {row[0] for row in rows}:
        positions, amounts = zip(
            *sorted((row[1:] for row in rows if row[0] == group), reverse=True),
            strict=True,
        )
        for position, running_total, next_amount in zip(
            positions, itertools.accumulate(amounts), [*amounts[1:], None], strict=True
        ):
            expected[group, position] = (running_total, sum(amounts), next_amount)
    assert actual == expected


def test_ranks_follow_byte_order(any_spark):
    texts = [
        first + second
        for first in ("", "a", "B", "é", "￿", "😀", '"', "\\", "\n")
        for second in "09 _zZ"
    ]
    ranked_df = with_rank(
        create_literal_df(any_spark, [[text] for text in texts], "text string"),
        [],
        ["text"],
        "rank",
    )
    assert dict(ranked_df.collect()) == {
        text: rank for rank, text in enumerate(sorted(texts, key=str.encode), 1)
    }


def test_single_group_is_split_into_many_small_slices(crowded_spark):
    sliced_df, n_slices = with_slices(
        crowded_spark.range(3000).selectExpr("1 AS g", "exp(id / 10) AS x"),
        ["g"],
        ["x"],
    )
    assert n_slices > 300
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 100


def test_top_n_per_group_and_collect_sorted_distinct(any_spark):
    df = any_spark.range(100).selectExpr("id % 2 AS g", "id DIV 4 AS x", "id")
    assert sorted(
        top_n_per_group(df, [], [-col("id")], 2).select("id", "rank").collect()
    ) == [(98, 2), (99, 1)]
    assert sorted(
        top_n_per_group(df, ["g"], ["id"], 1).select("id", "rank").collect()
    ) == [(0, 1), (1, 1)]
    assert dict(collect_sorted_distinct(df, ["g"], "x", "xs").collect()) == {
        0: list(range(25)),
        1: list(range(25)),
    }


def test_collect_sorted_distinct_merges_slices_into_one_row_per_group(crowded_spark):
    df = crowded_spark.range(0, 1300, 1, 4).selectExpr(
        "id < 1000 AS long", "id DIV 2 AS x"
    )
    actual = sorted(collect_sorted_distinct(df, ["long"], "x", "xs").collect())
    assert actual == [(False, list(range(500, 650))), (True, list(range(500)))]


def test_quantile_interpolation_matches_numpy(any_spark):
    rng = np.random.default_rng(0)
    samples = {
        "smooth": rng.normal(size=500),
        "hot value": np.append(np.zeros(200), rng.normal(size=201)),
        "two heaps": np.repeat([1.0, 1e9], 50),
        "one": [3.0],
        "four": [1.0, 2.0, 4.0, 9.0],
        **{f"size {size}": rng.normal(size=size) for size in range(2, 40)},
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, **QUARTILES, "high": 1.0}
    actual = exact_quantiles(
        create_literal_df(any_spark, rows, "g string, x double"),
        ["g"],
        "x",
        probabilities,
    ).collect()
    assert len(actual) == len(samples)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(samples[name], list(probabilities.values())), rel=1e-12
        )


def test_connected_components_handles_chains_stars_and_self_loops(any_spark):
    nodes = random.Random(0).sample(range(-500, 500), 260)
    edges = [
        *itertools.pairwise(nodes[:120]),
        *((nodes[120], node) for node in nodes[121:200]),
    ]
    edges += [
        *zip(nodes[200:230], nodes[230:], strict=True),
        (nodes[0], nodes[0]),
        edges[3],
        edges[3][::-1],
    ]
    roots_df = connected_components(
        create_literal_df(any_spark, edges, "a bigint, b bigint"), "a", "b"
    )
    components = brute_force.find_connected_components(edges)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sorted(roots_df.collect()) == sorted(expected)
    # A size estimate that grew with each iteration would stall query planning for long chains.
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", get_query_plan(roots_df, "cost"))


def test_materialize_is_idempotent_and_scratch_paths_use_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialize(materialized_df) is materialized_df
    assert get_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "work").startswith(get_checkpoint_dir(spark))
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")
