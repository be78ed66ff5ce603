"""Tests that leakage-safe training converges to the optimum for its split, sample weights and feature scaling."""

from collections import Counter

import numpy as np
import pytest

from imagelens.cli import main
from imagelens.jobs import safe_training
from imagelens.modeling.logistic import BASELINE_C
from imagelens.queries import duplicates, inputs
from tests import brute_force
from tests.support import make_image_row, picture, read_rows, collect_rows, write_tables


def test_scores_weights_and_threshold_match_brute_force(spark, sample_dir, warehouse):
    actual = collect_rows(
        safe_training.train_leakage_safe_model(
            *inputs.load_tables(spark, sample_dir, "images", "hospitals"), warehouse
        )
    )
    standard_images = brute_force.get_standard_images(read_rows(sample_dir, "images"))
    eligible_images = [
        row
        for row in standard_images
        if row["label"] in (0, 1) and row["hospital_id"] is not None
    ]
    eligible_images = {
        f"{row['split']}_{row['split_index']:05d}": row for row in eligible_images
    }
    splits = dict(
        duplicates.patient_grouped_splits(spark, sample_dir)
        .select("image_id", "new_split")
        .collect()
    )
    assert sorted((row["image_id"], row["new_split"]) for row in actual) == sorted(
        (image_id, splits[image_id]) for image_id in eligible_images
    )

    columns = "hospital_id", "label", "new_split", "score"
    site, label, split, score = (
        np.array([row[column] for row in actual]) for column in columns
    )
    pixels = brute_force.pixels([eligible_images[row["image_id"]] for row in actual])
    is_train = split == "train"
    features = np.empty_like(pixels)
    for hospital in set(site):
        train_pixels = pixels[
            is_train & (site == hospital) if hospital in site[is_train] else is_train
        ]
        features[site == hospital] = (
            pixels[site == hospital] - train_pixels.mean()
        ) / train_pixels.std()
    site_label_counts = Counter(zip(site[is_train], label[is_train], strict=True))
    site_counts = Counter(site[is_train])
    n_labels = Counter(hospital for hospital, _ in site_label_counts)
    weights = np.array(
        [
            site_counts[h] / n_labels[h] / site_label_counts[h, y]
            for h, y in zip(site[is_train], label[is_train], strict=True)
        ]
    )
    assert [
        row["weight"] for row in actual if row["weight"] is not None
    ] == pytest.approx(weights)
    reference_model = brute_force.ReferenceLogisticRegression(
        features[is_train], label[is_train], BASELINE_C, weights
    )
    assert score == pytest.approx(reference_model.score(features), abs=1e-6)

    (threshold,) = {row["threshold"] for row in actual}
    fpr, tpr = brute_force.compute_roc_curve(
        label[split == "val"], score[split == "val"]
    )
    assert (tpr - fpr)[list(score[split == "val"]).index(threshold)] == pytest.approx(
        (tpr - fpr).max()
    )
    metrics_df = (
        warehouse.table(safe_training.METRICS_TABLE)
        .read()
        .filter("new_split = 'external'")
    )
    true_positive_sites = site[
        (split == "external") & (label == 1) & (score >= threshold)
    ]
    expected = {
        "all": len(true_positive_sites),
        **Counter(map(str, true_positive_sites)),
    }
    assert {row.hospital: row.tp for row in metrics_df.collect() if row.tp} == expected


@pytest.mark.parametrize("n_classes", [1, 2])
def test_cli_fails_without_external_evaluation(spark, tmp_path, n_classes):
    images = [
        make_image_row("train", index, index % n_classes, picture(index), hospital_id=1)
        for index in range(12)
    ]
    data_dir = write_tables(tmp_path / "data", images=images)
    assert (
        main(["train-safely", "--data", data_dir, "--out", str(tmp_path / "out")]) == 1
    )
    scores_df = spark.read.parquet(
        str(tmp_path / "out" / "tables" / safe_training.SCORES_TABLE)
    )
    assert scores_df.count() == 12 * (n_classes - 1)
