"""Tests for the physical plan properties that let queries scale to large datasets."""

import re

import pytest

from imagelens.queries.catalog import all_queries
from tests.support import get_query_plan


@pytest.fixture
def plans_of(sample_dir, monkeypatch):
    """Return a function that captures a query's checkpoint plans and final plan as a single string."""

    def capture_plans(session, query_name: str) -> str:
        checkpoint_plans = []
        df_class = type(session.range(0))
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: checkpoint_plans.append(get_query_plan(df))
            or original_checkpoint(df),
        )
        final_plan = get_query_plan(all_queries()[query_name](session, sample_dir))
        return "\n\n".join([*checkpoint_plans, final_plan])

    return capture_plans


def find_plan_nodes(plans: str, operator: str) -> list[str]:
    return [
        node
        for node in re.split(r"\n\n+", plans)
        if re.match(rf"\(\d+\) {operator}\b", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "intensity_effect_size",
        "unusual_images",
        "metadata_listing",
        "duplicate_images",
        "drop_leaked",
        "arrival_triage",
    ],
)
def test_pixels_are_read_once_and_never_shuffled(spark, plans_of, name):
    plans = plans_of(spark, name)
    assert sum("pixels#" in scan for scan in find_plan_nodes(plans, "Scan")) == 1
    assert find_plan_nodes(plans, "Exchange")
    assert not any(
        "pixels#" in shuffle for shuffle in find_plan_nodes(plans, "Exchange")
    )
    assert not find_plan_nodes(
        plans, "(BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin)"
    )


@pytest.mark.parametrize("name", ["split_summary", "check_labels", "patient_leakage"])
def test_label_queries_do_not_read_pixels(spark, plans_of, name):
    assert "pixels#" not in plans_of(spark, name)


@pytest.mark.parametrize(
    "name",
    ["check_duplicates", "label_conflicts", "batch_validation", "failed_image_retry"],
)
def test_hashing_and_readability_checks_use_no_python_udfs(spark, plans_of, name):
    assert "Python" not in plans_of(spark, name)


def test_unused_statistics_are_pruned_and_format_filter_is_pushed_down(spark, plans_of):
    plans = plans_of(spark, "intensity_effect_size")
    (udf_node,), (scan,) = find_plan_nodes(plans, "ArrowEvalPython"), find_plan_nodes(
        plans, "Scan"
    )
    assert udf_node.count("pixel_statistics(") == 1
    assert "EqualNullSafe(dtype,uint8)" in scan


@pytest.mark.parametrize(
    "name", ["metadata_listing", "roc_curve", "misclassified_images"]
)
def test_windows_are_partitioned_by_slice_or_run_over_slice_aggregates(
    crowded_spark, plans_of, name
):
    windows = find_plan_nodes(plans_of(crowded_spark, name), "Window")
    per_slice_windows = [
        window
        for window in windows
        if re.search(r"windowspecdefinition\(_slice#\d+,", window)
    ]
    cross_slice_windows = [
        window for window in windows if re.search(r"_slice#\d+ ASC", window)
    ]
    assert per_slice_windows
    assert len(per_slice_windows) + len(cross_slice_windows) == len(windows)


@pytest.mark.parametrize(
    "name", ["duplicate_members", "lookup_pixels", "pixel_features"]
)
def test_only_hot_keys_and_key_bitmaps_require_broadcast(crowded_spark, plans_of, name):
    broadcasts = find_plan_nodes(plans_of(crowded_spark, name), "BroadcastExchange")
    assert all(
        re.search(r"Input \[2\]: \[(_hash#\w+, _parts|_block#\w+, _key_bitmap)#", node)
        for node in broadcasts
    )


@pytest.mark.parametrize(
    ("name", "bulk"),
    [
        ("verify_duplicates", "pixels"),
        ("stale_metadata_recompute", "pixels"),
        ("incremental_metadata_append", "pixels"),
        ("lookup_pixels", "pixels"),
        ("validation_gate", "content"),
    ],
)
def test_payload_is_prefiltered_by_key_bitmap_in_one_scan_before_any_shuffle(
    crowded_spark, plans_of, name, bulk
):
    plans = plans_of(crowded_spark, name).split("== Physical Plan ==")
    payload_plans = [
        plan
        for plan in plans
        if any(f"{bulk}#" in scan for scan in find_plan_nodes(plan, "Scan parquet"))
    ]
    assert sum("_key_bitmap" in plan for plan in payload_plans) == 1
    assert not any(
        re.search(rf"\b({bulk}|location)#", node)
        for plan in payload_plans
        for node in find_plan_nodes(plan, "Exchange")
    )
    (prefilter_plan,) = (plan for plan in payload_plans if "_key_bitmap" in plan)
    assert len(re.findall(r"\bsha[12]\(", prefilter_plan)) <= 1
