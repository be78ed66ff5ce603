"""Tests with hand-computed expected values, covering ties, edge cases, schemas and report sort order."""

import csv
import math
from pathlib import Path

import numpy as np
import pytest

from imagelens.jobs import reports, validation
from imagelens.queries import duplicates, evaluation, feed, intensity
from imagelens.sources.warehouse import Warehouse
from tests.awkward_tables import content_hash
from tests.support import (
    MONDAY,
    make_arrival_row,
    make_df,
    make_image_row,
    picture,
    write_tables,
)


def make_striped_image(mean: int, sd: int) -> np.ndarray:
    """Build a 28x28 image with exactly the given pixel mean and standard deviation."""
    return np.resize(np.array([mean - sd, mean + sd], np.uint8), (28, 28))


def make_inlier_images(split: str, count: int) -> list[dict]:
    """Build image rows with mean 120-124 and std 40-44, so both have a median absolute deviation of about 1."""
    return [
        make_image_row(
            split,
            index,
            index % 2,
            make_striped_image(120 + index % 5, 40 + index // 5 % 5),
        )
        for index in range(count)
    ]


def format_schema(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.fixture(scope="module")
def scores_dir(tmp_path_factory) -> str:
    """Write a scores table from each model's ranked labels, with scores descending from 7/8 in steps of 1/8."""
    ranked_labels = {
        ("tied", "val"): [1, 0, 1, 0],
        ("inverted", "val"): [0, 0, 1, 1],
        ("straight", "val"): [1, 1, 1, 0, 0, 0, 1],
        ("untuned", "test"): [None, None, 1, None, 0],
    }
    rows = [
        {
            "model_name": model,
            "split": split,
            "split_index": index,
            "label": label,
            "score": (7 - index) / 8,
        }
        for (model, split), labels in ranked_labels.items()
        for index, label in enumerate(labels)
    ]
    return write_tables(tmp_path_factory.mktemp("scores"), scores=rows)


def test_youden_threshold_is_highest_on_ties_and_infinite_for_inverted_model(
    spark, scores_dir
):
    result_df = evaluation.youden_threshold(spark, scores_dir)
    assert format_schema(result_df) == (
        "model_name string, threshold double, sensitivity double, specificity double, youden_j double"
    )
    assert sorted(result_df.collect()) == [
        ("inverted", math.inf, 0, 1, 0),
        ("straight", 5 / 8, 3 / 4, 1, 3 / 4),
        ("tied", 7 / 8, 1 / 2, 1, 1 / 2),
    ]


def test_roc_curve_drops_intermediate_collinear_points(spark, scores_dir):
    roc_df = (
        evaluation.roc_curve(spark, scores_dir)
        .filter("model_name = 'straight'")
        .drop("model_name", "split")
    )
    assert (
        format_schema(roc_df)
        == "point bigint, threshold double, fp bigint, tp bigint, fpr double, tpr double"
    )
    assert sorted(roc_df.collect()) == [
        (0, math.inf, 0, 0, 0, 0),
        (1, 7 / 8, 0, 1, 0, 1 / 4),
        (2, 5 / 8, 0, 3, 0, 3 / 4),
        (3, 2 / 8, 3, 3, 1, 3 / 4),
        (4, 1 / 8, 3, 4, 1, 1),
    ]


def test_operating_point_uses_nearest_threshold_and_prefers_higher_on_ties(
    spark, scores_dir
):
    assert sorted(evaluation.operating_point(spark, scores_dir).collect()) == [
        ("inverted", "val", math.inf, math.inf, 0, 0),
        ("straight", "val", 5 / 8, 5 / 8, 0, 3 / 4),
        ("tied", "val", 7 / 8, 7 / 8, 0, 1 / 2),
        ("untuned", "test", 4 / 8, 5 / 8, 0, 1),
    ]


def test_outlier_exemplars_deduplicate_against_selected_images_only(spark, tmp_path):
    dark_low_contrast_images = [
        make_striped_image(mean, sd)
        for mean, sd in ((10, 1), (10, 1), (20, 2), (30, 3), (40, 4), (50, 5))
    ]
    images = make_inlier_images("train", 50)
    images += [
        make_image_row("val", index, 0, pixels)
        for index, pixels in enumerate(dark_low_contrast_images)
    ]
    exemplars_df = intensity.outlier_exemplars(
        spark, write_tables(tmp_path, images=images)
    )
    exemplars_df = exemplars_df.select(
        "reason", "pick", "n_flagged", "image_id", "rank_in_reason"
    )
    assert (
        format_schema(exemplars_df)
        == "reason string, pick int, n_flagged bigint, image_id string, rank_in_reason bigint"
    )
    assert sorted(exemplars_df.collect()) == [
        ("very dark", 1, 6, "val_00000", 1),
        ("very dark", 2, 6, "val_00002", 3),
        ("very dark", 3, 6, "val_00003", 4),
        ("very dark", 4, 6, "val_00004", 5),
        ("very low contrast", 1, 6, "val_00005", 6),
    ]


def test_histogram_includes_upper_edge_and_uses_one_bin_for_constant_values(
    spark, tmp_path
):
    images = [
        make_image_row("train", index, 0, make_striped_image(mean, 5))
        for index, mean in enumerate((10, 12, 86, 88))
    ]
    histogram_df = intensity.intensity_histogram(
        spark, write_tables(tmp_path, images=images)
    ).drop("class")
    assert format_schema(histogram_df) == (
        "statistic string, bin int, bin_low double, bin_high double, n_images bigint, density double, "
        "class_size bigint, class_median double"
    )
    rows = sorted(histogram_df.collect())
    assert len(rows) == 39 + 1
    assert [row for row in rows if row.n_images] == [
        ("mean_intensity", 1, 10, 12, 1, 1 / 8, 4, 49),
        ("mean_intensity", 2, 12, 14, 1, 1 / 8, 4, 49),
        ("mean_intensity", 39, 86, 88, 2, 2 / 8, 4, 49),
        ("std_intensity", 1, 5, 5, 4, None, 4, 5),
    ]


def test_arrival_triage_assigns_expected_actions(spark, tmp_path):
    cases = [
        (make_arrival_row(0, picture(0)), "new"),
        (make_arrival_row(1, picture(0), arrived_at=MONDAY), "duplicate"),
        (make_arrival_row(2, picture(2)), "duplicate"),
        (
            make_arrival_row(3, picture(3), source_uri="given up", pixels=None),
            "exhausted",
        ),
        (make_arrival_row(4, picture(4), source_uri="given up"), "retry"),
        (
            make_arrival_row(5, picture(5), source_uri="failed once", pixels=b""),
            "retry",
        ),
        (make_arrival_row(6, picture(6), source_uri="flaky", pixels=b"cut"), "new"),
        (make_arrival_row(7, picture(7), source_uri="flaky"), "retry"),
    ]
    entries = [
        (content_hash(cases[2][0]), "ok", 1),
        ("given up", "failed", 3),
        ("failed once", "failed", 1),
    ]
    ledger = [
        dict(zip(("ledger_key", "status", "attempts"), entry, strict=True))
        for entry in entries
    ]
    arrivals = [row for row, _ in cases] * 2
    result_df = feed.arrival_triage(
        spark, write_tables(tmp_path, arrivals=arrivals, image_ledger=ledger)
    )
    assert (
        format_schema(result_df)
        == "arrival_id bigint, source_uri string, readable boolean, ledger_key string, action string"
    )
    assert [row.action for row in sorted(result_df.collect())] == [
        action for _, action in cases
    ]


@pytest.mark.parametrize("query", [feed.ledger_upsert, feed.stream_ledger_upsert])
def test_ledger_upsert_merges_image_uris_across_buckets_into_one_entry(
    crowded_spark, tmp_path, query
):
    arrivals = [
        make_arrival_row(index, picture(0), source_uri=f"uri {index % 150}")
        for index in range(300)
    ]
    (entry,) = query(crowded_spark, write_tables(tmp_path, arrivals=arrivals)).collect()
    uris = sorted(f"uri {index}" for index in range(150))
    assert entry == (
        content_hash(arrivals[0]),
        uris,
        "ok",
        None,
        1,
        3,
        MONDAY,
        arrivals[-1]["arrived_at"],
    )


def test_comma_in_split_name_does_not_affect_duplicate_sort_order(spark, tmp_path):
    images = [
        make_image_row(f"a,{letter}", 0, 0, picture(index // 2))
        for index, letter in enumerate("stuvwxyz")
    ]
    expected = [
        f"a,{first}_00000,a,{second}_00000"
        for first, second in ("st", "uv", "wx", "yz")
    ]
    for query in (duplicates.duplicate_images, duplicates.cross_split_duplicates):
        assert [
            row.image_ids
            for row in query(spark, write_tables(tmp_path, images=images)).collect()
        ] == expected


def test_reports_are_sorted_and_large_duplicate_group_stays_in_one_row(
    crowded_spark, tmp_path
):
    images = [
        row
        for split in ("extra", "test", "val", "train")
        for row in make_inlier_images(split, 25)
    ]
    images += [
        make_image_row("train", 100 + index, None, np.zeros((2, 2), np.uint8))
        for index in range(150)
    ]
    outliers = (
        make_striped_image(60, 42),
        make_striped_image(50, 42),
        make_striped_image(200, 2),
    )
    images += [
        make_image_row("val", 100 + index, None, pixels)
        for index, pixels in enumerate(outliers)
    ]
    warehouse = Warehouse(crowded_spark, str(tmp_path))
    empty_split_sizes_df = make_df(crowded_spark, "split_sizes", [])
    validation.validate_collection(
        make_df(crowded_spark, "images", images), empty_split_sizes_df, warehouse
    )
    reports.export_reports(warehouse)

    def read_report_columns(report: str, *columns: str) -> list[str]:
        part_files = sorted(
            Path(warehouse.folder.removeprefix("file:"), "reports", report).glob(
                "*.csv"
            )
        )
        records = (
            record
            for part_file in part_files
            for record in csv.DictReader(part_file.read_text().splitlines())
        )
        return [" ".join(record[column] for column in columns) for record in records]

    assert read_report_columns("validation_results", "check") == [
        "split_counts",
        "label_values",
        "image_dimensions",
        "missing_or_invalid",
        "low_variance",
        "exact_duplicates",
    ]
    assert read_report_columns("split_summary", "split")[:3] == ["train", "val", "test"]
    assert read_report_columns("intensity_by_class", "statistic", "class") == [
        f"{statistic}_intensity {class_name}"
        for statistic in ("mean", "std", "median", "min", "max")
        for class_name in ("normal", "pneumonia", "unknown")
    ]
    effect_size_keys = read_report_columns(
        "intensity_effect_size", "statistic", "split"
    )
    assert effect_size_keys[:3] + effect_size_keys[5:8] == [
        f"{statistic}_intensity {split}"
        for statistic in ("mean", "std")
        for split in ("train", "val", "test")
    ]
    assert read_report_columns("unusual_images", "reason", "image_id") == [
        "very bright val_00102",
        "very dark val_00101",
        "very dark val_00100",
        "very low contrast val_00102",
    ]
    assert read_report_columns("duplicate_images", "image_ids") == [
        ",".join(f"train_{index:05d}" for index in range(100, 250)),
        *(
            ",".join(
                f"{split}_{index:05d}" for split in ("extra", "test", "train", "val")
            )
            for index in range(25)
        ),
    ]
