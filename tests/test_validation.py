"""Tests that each data quality issue triggers its check and that only a FAIL status blocks a dataset's export."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from imagelens.jobs import build, reports, validation
from imagelens.operators import checks
from imagelens.operators.profile import profile_images
from imagelens.queries import archives, quality
from imagelens.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_image_row,
    make_npz,
    picture,
    collect_rows,
    make_split_arrays,
    run_duckdb_query,
    write_tables,
)

SIZES = {"train": 12, "val": 4, "test": 4}
VALID_ARRAYS = make_split_arrays(**SIZES)


def replace_first_value(key: str, value) -> dict:
    array = VALID_ARRAYS[key].copy()
    array[0] = value
    return {key: array}


# Maps each dataset name to its overrides of VALID_ARRAYS and its expected non-PASS statuses.
VALIDATION_CASES = {
    "sound": ({}, {}),
    "one channel": (
        {
            "val_images": VALID_ARRAYS["val_images"][..., None],
            "val_labels": VALID_ARRAYS["val_labels"].ravel(),
        },
        {},
    ),
    "flat image": (replace_first_value("train_images", 90), {"low_variance": "WARN"}),
    "copy": (
        replace_first_value("val_images", VALID_ARRAYS["train_images"][0]),
        {"exact_duplicates": "WARN"},
    ),
    "bad label": (replace_first_value("train_labels", 7), {"label_values": "FAIL"}),
    "one class": (
        {"val_labels": VALID_ARRAYS["val_labels"] * 0},
        {"label_values": "FAIL"},
    ),
    "lost rows": (
        {key: VALID_ARRAYS[key][:2] for key in ("test_images", "test_labels")},
        {"split_counts": "FAIL"},
    ),
    "extra split": (make_split_arrays(5, spare=2), {"split_counts": "FAIL"}),
    "colour": (
        {"val_images": np.stack([VALID_ARRAYS["val_images"]] * 3, -1)},
        {"image_dimensions": "FAIL"},
    ),
    "reshaped": (
        {"val_images": VALID_ARRAYS["val_images"].reshape(4, 14, 56)},
        {"image_dimensions": "FAIL"},
    ),
    "deep pixels": (
        {"val_images": VALID_ARRAYS["val_images"].astype(np.uint16)},
        {"missing_or_invalid": "FAIL"},
    ),
    "wide labels": (
        {"val_labels": VALID_ARRAYS["val_labels"].astype(np.int64)},
        {"missing_or_invalid": "FAIL"},
    ),
    "nan": (
        {
            "val_images": np.where(
                np.eye(28), np.float32("nan"), VALID_ARRAYS["val_images"]
            )
        },
        {"missing_or_invalid": "FAIL"},
    ),
    "one file cut": ({}, {}),
}
PASSING_CASES = {"sound", "one channel", "flat image", "copy"}

ARCHIVES = [
    *(
        {
            "source_file": f"{name}.npz",
            "dataset": name,
            "content": make_npz(**VALID_ARRAYS | overrides),
        }
        for name, (overrides, _) in VALIDATION_CASES.items()
    ),
    *(
        {"source_file": f"{name} (2).npz", "dataset": name, "content": b"PK"}
        for name in ("one file cut", "all cut")
    ),
]
SPLIT_SIZES = [
    {
        "source_file": f"{name}.npz",
        "dataset": name,
        "split": split,
        "expected_images": size,
    }
    for name in [*VALIDATION_CASES, "all cut", "never came"]
    for split, size in SIZES.items()
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build.build_and_export(
        make_df(spark, "archive_files", ARCHIVES),
        make_df(spark, "split_sizes", SPLIT_SIZES),
        warehouse,
    )
    return warehouse


def test_quality_gate_evaluates_each_dataset_independently(built):
    gate_results = {
        row["dataset"]: row
        for row in collect_rows(built.table(build.GATE_TABLE).read())
    }
    assert gate_results.pop("all cut") == {
        "dataset": "all cut",
        "n_rejected": 1,
        "n_images": 0,
        **dict.fromkeys(checks.CHECKS),
        "passed": False,
    }
    non_pass_statuses = {
        name: {check: row[check] for check in checks.CHECKS if row[check] != "PASS"}
        for name, row in gate_results.items()
    }
    assert non_pass_statuses == {
        name: statuses for name, (_, statuses) in VALIDATION_CASES.items()
    }
    assert {
        name for name, row in gate_results.items() if row["passed"]
    } == PASSING_CASES


def test_dry_run_with_large_data_plans_matches_stored_gate_results(
    crowded_spark, built
):
    gate_df = build.dry_run_validation(
        make_df(crowded_spark, "archive_files", ARCHIVES),
        make_df(crowded_spark, "split_sizes", SPLIT_SIZES),
    )
    assert_same_rows(
        collect_rows(gate_df), collect_rows(built.table(build.GATE_TABLE).read())
    )


def test_failed_datasets_are_kept_in_validation_tables_but_excluded_from_reports(built):
    def get_dataset_names(table) -> set[str]:
        return {row.dataset for row in table.read().collect()}

    assert get_dataset_names(built.table(validation.METADATA_TABLE)) == set(
        VALIDATION_CASES
    )
    assert get_dataset_names(built.table(validation.RESULTS_TABLE)) == set(
        VALIDATION_CASES
    )
    assert get_dataset_names(built.table(validation.LOW_VARIANCE_TABLE)) == {
        "flat image"
    }
    assert get_dataset_names(built.report("duplicate_images")) == {"copy"}
    for name in (
        "validation_results",
        "split_summary",
        "intensity_by_class",
        "intensity_effect_size",
    ):
        assert get_dataset_names(built.report(name)) == PASSING_CASES


def test_revalidation_checks_stored_metadata_without_modifying_it(
    spark, built, warehouse
):
    metadata_df = built.table(validation.METADATA_TABLE).read()
    edited_df = metadata_df.filter(
        "NOT (dataset = 'sound' AND image_id = 'val_00003')"
    ).replace(7, 0, "label")
    stored_rows = collect_rows(
        warehouse.table(validation.METADATA_TABLE).replace(edited_df)
    )
    inputs = make_df(spark, "archive_files", ARCHIVES), make_df(
        spark, "split_sizes", SPLIT_SIZES
    )
    before = {row[:5] for row in built.table(validation.RESULTS_TABLE).read().collect()}
    after = {row[:5] for row in build.revalidate(*inputs, warehouse).collect()}
    assert len(after) == 6 * len(VALIDATION_CASES)
    assert after - before == {
        ("sound", 1, "split_counts", "FAIL", 1),
        ("bad label", 2, "label_values", "PASS", 0),
    }
    assert_same_rows(
        collect_rows(warehouse.table(validation.METADATA_TABLE).read()), stored_rows
    )
    assert warehouse.table("duplicates_by_splits").read().collect() == [
        ("copy", "train,val", 1, 2)
    ]
    outlier_counts = warehouse.table("unusual_by_class").read().collect()
    assert ("flat image", "very low contrast", 1, 0, 0) in outlier_counts
    assert {row.dataset for row in outlier_counts} <= PASSING_CASES - {"sound"} | {
        "bad label"
    }


@pytest.mark.parametrize("dataset", ["flat image", "copy"])
def test_multi_dataset_reports_match_standalone_reports(
    spark, built, warehouse, dataset
):
    images = brute_force.read_archive_images(
        row for row in ARCHIVES if row["dataset"] == dataset
    )
    split_sizes = [row for row in SPLIT_SIZES if row["dataset"] == dataset]
    validation.validate_collection(
        make_df(spark, "images", images),
        make_df(spark, "split_sizes", split_sizes),
        warehouse,
    )
    standalone_reports = reports.export_reports(warehouse)
    for name, standalone_df in standalone_reports.items():
        filtered_df = built.report(name).read().filter(col("dataset") == dataset)
        assert filtered_df.columns == ["dataset", *standalone_df.columns]
        assert filtered_df.drop("dataset").collect() == standalone_df.collect()
    assert [
        row.check for row in standalone_reports["validation_results"].collect()
    ] == list(checks.CHECKS)
    assert [row.split for row in standalone_reports["split_summary"].collect()] == [
        "train",
        "val",
        "test",
        "all",
    ]


@pytest.mark.parametrize(
    ("column", "value", "broken"),
    [
        ("label", "label", set()),
        (
            "mean_intensity",
            "double('nan')",
            {"null:mean_intensity", "non_finite_statistics", "order"},
        ),
        ("max_intensity", "300L", {"out_of_range"}),
        ("min_intensity", "200L", {"order"}),
        ("std_intensity", "-1D", {"negative_std"}),
        ("std_intensity", "double('inf')", {"non_finite_statistics"}),
        ("width", None, {"missing_columns", "null:width"}),
    ],
)
def test_corrupted_metadata_fails_expected_rules(spark, column, value, broken):
    images_df = make_df(spark, "images", [make_image_row("train", 0, 0, picture(0))])
    metadata_df = profile_images(images_df)
    metadata_df = (
        metadata_df.withColumn(column, expr(value))
        if value
        else metadata_df.drop(column)
    )
    rule_results = checks.check_missing_invalid(
        metadata_df, checks.image_formats(images_df)
    ).collect()
    assert len(rule_results) == 26
    assert {row.rule for row in rule_results if row.status == "FAIL"} == broken


def test_validation_report_counts_match_individual_checks(spark, awkward_dir):
    def get_violations(query_name: str) -> list[dict]:
        return [
            row
            for row in run_duckdb_query(awkward_dir, query_name)[1]
            if row.get("status") != "PASS"
        ]

    report = quality.validation_report(spark, awkward_dir).collect()
    assert [row[:4] for row in report] == [
        (1, "split_counts", "FAIL", len(get_violations("check_split_counts"))),
        (2, "label_values", "FAIL", len(get_violations("check_labels"))),
        (
            3,
            "image_dimensions",
            "FAIL",
            sum(row["n_images"] for row in get_violations("check_dimensions")),
        ),
        (4, "missing_or_invalid", "FAIL", len(get_violations("check_missing_invalid"))),
        (5, "low_variance", "WARN", len(get_violations("low_variance_images"))),
        (6, "exact_duplicates", "WARN", len(get_violations("duplicate_images"))),
    ]
    assert all(row.detail for row in report)


def test_metadata_from_archives_matches_metadata_from_decoded_images(spark, tmp_path):
    input_archives = [
        row for row in ARCHIVES if row["dataset"] in ("copy", "nan", "all cut")
    ]
    data_dir = write_tables(
        tmp_path / "delivery", archive_files=input_archives, split_sizes=SPLIT_SIZES
    )
    expected = []
    for archive in input_archives:
        decoded_dir = write_tables(
            tmp_path / archive["dataset"],
            images=brute_force.read_archive_images([archive]),
        )
        export_status = {
            "dataset": archive["dataset"],
            "exported": archive["dataset"] in PASSING_CASES,
        }
        expected += [
            row | export_status
            for row in run_duckdb_query(decoded_dir, "image_metadata")[1]
        ]
    assert_same_rows(collect_rows(archives.metadata_build(spark, data_dir)), expected)
