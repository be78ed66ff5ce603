"""End-to-end tests for the study pipeline, starting from an empty warehouse."""

import hashlib

import numpy as np
import pytest

from imagelens.jobs import baseline, study
from imagelens.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    get_labeled_examples,
    labels,
)
from tests.support import make_df, make_npz, make_split_arrays

SIZES = {"train": 40, "val": 12, "test": 12}


def make_oak_arrays() -> dict[str, np.ndarray]:
    arrays = make_split_arrays(1, **SIZES)
    arrays["val_images"][0] = arrays["train_images"][0]
    arrays["train_images"][1] = 0
    return arrays


DATASETS = {
    "oak": make_oak_arrays(),
    "no val": make_split_arrays(2, train=6, test=4),
    "bad label": make_split_arrays(3, train=4)
    | {"train_labels": np.arange(4, dtype=np.uint8)},
    "tampered": make_split_arrays(4, train=4),
}
ARCHIVES = [
    {"source_file": f"{name}.npz", "dataset": name, "content": make_npz(**arrays)}
    for name, arrays in DATASETS.items()
]


def run_and_collect_summary(spark, warehouse, archives) -> dict:
    checksums = [
        {
            "source_file": row["source_file"],
            "expected_md5": hashlib.md5(
                row["content"] * (row["dataset"] != "tampered")
            ).hexdigest(),
        }
        for row in archives
    ]
    split_sizes = [
        {
            "source_file": f"{name}.npz",
            "dataset": name,
            "split": key.removesuffix("_labels"),
            "expected_images": len(array),
        }
        for name, arrays in DATASETS.items()
        for key, array in arrays.items()
        if key.endswith("_labels")
    ]
    inputs = {
        "archive_files": archives,
        "checksums": checksums,
        "split_sizes": split_sizes,
    }
    summary_df = study.run_study(
        *(make_df(spark, name, rows) for name, rows in inputs.items()), warehouse
    )
    return {row.dataset: row for row in summary_df.collect()}


@pytest.fixture(scope="module")
def studied(spark, tmp_path_factory) -> tuple[Warehouse, dict]:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("study") / "not yet there")
    )
    return warehouse, run_and_collect_summary(spark, warehouse, ARCHIVES)


def test_datasets_halt_on_bad_checksum_or_failed_validation_but_not_on_warning(studied):
    warehouse, summary = studied
    assert summary["tampered"][1:] == ("bad_checksum", *[None] * 7)
    assert summary["bad label"][1:] == ("invalid", *[None] * 7)
    assert summary["no val"][1:5] == ("complete", 10, 50.0, 0)
    assert summary["no val"][-2:] == (None, None)
    assert summary["oak"][1:5] == ("complete", 64, 50.0, 1)
    assert {
        row.dataset for row in warehouse.table("image_metadata").read().collect()
    } == {"oak", "no val", "bad label"}


def test_summary_metrics_match_brute_force(studied):
    warehouse, summary = studied
    images = brute_force.read_archive_images(ARCHIVES[:1])
    intensity_stats = brute_force.statistics(images)[:, :2]
    deviations = np.abs(intensity_stats - np.median(intensity_stats, axis=0))
    assert (
        summary["oak"].n_unusual
        == (deviations > 3.5 * 1.4826 * np.median(deviations, axis=0)).any(axis=1).sum()
        > 0
    )
    normal_contrast, pneumonia_contrast = (
        intensity_stats[labels(images) == label, 1] for label in (0, 1)
    )
    assert summary["oak"].contrast_d == round(
        (pneumonia_contrast.mean() - normal_contrast.mean())
        / np.sqrt((normal_contrast.var(ddof=1) + pneumonia_contrast.var(ddof=1)) / 2),
        2,
    )

    train = get_labeled_examples(images, "train")
    test = get_labeled_examples(images, "test")
    best_params = (
        warehouse.table(baseline.SEARCH_TABLE).read().filter("selected").first()
    )
    for actual_auc, extract_features, c in (
        (summary["oak"].pixel_test_auc, brute_force.pixels, best_params.C),
        (summary["oak"].stats_test_auc, brute_force.statistics, 1),
    ):
        assert actual_auc == pytest.approx(
            auc(
                labels(test),
                ReferenceLogisticRegression(
                    extract_features(train), labels(train), c
                ).score(extract_features(test)),
            )
        )


def test_plot_data_and_metrics_are_stored(studied):
    warehouse, _ = studied
    expected_counts = {
        "intensity_histogram": 2 * 2 * 39,
        "typical_images": 4,
        "outlier_exemplars": 1,
        "confusion_matrix": 4,
        "operating_point": 2,
        "shortcut_ablation": 3,
        "model_comparison": 3,
        "duplicates_by_splits": 1,
        "unusual_by_class": 2,
    }
    assert {
        name: warehouse.table(name).read().filter("dataset = 'oak'").count()
        for name in expected_counts
    } == expected_counts
    roc_endpoints_df = warehouse.table("roc_curve").read().filter("fpr = 1 AND tpr = 1")
    assert sorted(roc_endpoints_df.selectExpr("split", "fp + tp").collect()) == [
        ("test", 12),
        ("val", 11),
    ]
    assert warehouse.table("verified_duplicates").read().select(
        "dataset", "identical"
    ).collect() == [("oak", True)]
    metrics_df = warehouse.report(baseline.METRICS_REPORT).read()
    assert metrics_df.select("dataset", "split").collect() == [
        ("oak", "test"),
        ("oak", "test (always pneumonia)"),
    ]


def test_study_finishes_when_no_dataset_completes(spark, warehouse):
    assert [
        row.outcome
        for row in run_and_collect_summary(spark, warehouse, ARCHIVES[-1:]).values()
    ] == ["bad_checksum"]
    assert warehouse.report("split_summary").read().isEmpty()
