"""Tests that fitted models match exact reference solutions and that model selection never uses the test split."""

from collections import Counter

import numpy as np
import pytest

from imagelens.jobs import baseline
from imagelens.modeling import features, logistic, probes, selection
from imagelens.queries import evaluation, models
from imagelens.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    get_labeled_examples,
    labels,
    pixels,
    exclude_train_overlap,
)
from tests.support import (
    make_df,
    make_image_row,
    picture,
    read_rows,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def images(sample_dir) -> list[dict]:
    return read_rows(sample_dir, "images")


@pytest.fixture(scope="module")
def optima(images) -> dict[float, ReferenceLogisticRegression]:
    train = get_labeled_examples(images, "train")
    return {
        c: ReferenceLogisticRegression(pixels(train), labels(train), c)
        for c in selection.C_GRID
    }


@pytest.fixture(scope="module")
def sample_examples(spark, sample_dir):
    return features.labelled_examples(read_table(spark, sample_dir, "images"))


@pytest.fixture(scope="module")
def model(sample_examples) -> logistic.LinearModel:
    return logistic.fit_baseline(sample_examples)


@pytest.fixture(scope="module")
def selected(sample_examples) -> selection.ModelSelection:
    return selection.select_model(sample_examples)


def make_small_collection(**split_sizes: int) -> list[dict]:
    """Build images for each split, zeroing the top pixel row so that some features are constant."""
    rows = []
    for split, size in split_sizes.items():
        for index in range(size):
            label = int(index % 3 > 0)
            rows.append(
                make_image_row(
                    split,
                    index,
                    label,
                    np.pad(picture(len(rows), label)[1:], ((1, 0), (0, 0))),
                )
            )
    return rows


def test_fit_converges_to_optimum(spark, model, optima):
    reference = optima[logistic.BASELINE_C]
    model_rows = sorted(logistic.model_to_table(spark, model).collect())
    assert [row.feature_index for row in model_rows] == list(range(-1, 784))
    assert model_rows[0][1:3] == (None, None)
    assert [row.train_mean for row in model_rows[1:]] == pytest.approx(
        reference.mean, abs=1e-12
    )
    assert [row.train_scale for row in model_rows[1:]] == pytest.approx(
        reference.scale, abs=1e-12
    )
    assert reference.objective(
        np.array([row.coefficient for row in model_rows])
    ) == pytest.approx(reference.objective(reference.solution), rel=1e-6)


@pytest.mark.parametrize("seeds", [(0, 1), (0, 0), (0, 1, 1, 0, 1)])
def test_fit_converges_when_centred_features_have_rank_at_most_one(spark, seeds):
    rows = [
        make_image_row("train", index, index % 2, picture(seed))
        for index, seed in enumerate(seeds)
    ]
    fitted_models = logistic.fit_balanced(
        make_df(spark, "images", rows), "pixels", selection.C_GRID
    )
    for c, fitted_model in zip(selection.C_GRID, fitted_models, strict=True):
        reference = ReferenceLogisticRegression(pixels(rows), labels(rows), c)
        loss = reference.objective(
            np.append(fitted_model.intercepts, fitted_model.coefficients)
        )
        assert loss == pytest.approx(reference.objective(reference.solution), rel=1e-4)


def test_fit_with_small_pilot_sample_converges_to_full_data_optimum(
    sample_examples, images, optima
):
    train_df = features.select_splits(sample_examples, "train")
    test_pixels = pixels(get_labeled_examples(images, "test"))
    for c, fitted_model in zip(
        (0.001, 0.01),
        logistic.fit_balanced(train_df, "pixels", (0.001, 0.01), 100),
        strict=True,
    ):
        loss = optima[c].objective(
            np.append(fitted_model.intercepts, fitted_model.coefficients)
        )
        assert loss == pytest.approx(optima[c].objective(optima[c].solution), rel=1e-8)
        assert 1 / (
            1 + np.exp(-fitted_model.margins(test_pixels)[:, 0])
        ) == pytest.approx(optima[c].score(test_pixels), abs=1e-4)


def test_scores_match_reference_and_are_identical_for_duplicates(
    spark, sample_dir, images, model, optima
):
    restored_model = logistic.model_from_table(logistic.model_to_table(spark, model))
    scores = {
        row.image_id: row.score
        for row in logistic.score_images(
            read_table(spark, sample_dir, "images"), restored_model
        ).collect()
    }
    standard_images = brute_force.get_standard_images(images)
    actual = [
        scores.pop(f"{row['split']}_{row['split_index']:05d}")
        for row in standard_images
    ]
    assert not scores
    assert actual == pytest.approx(
        optima[logistic.BASELINE_C].score(pixels(standard_images)), abs=1e-3
    )
    assert len(
        {
            (row["pixels"], score)
            for row, score in zip(standard_images, actual, strict=True)
        }
    ) == len({row["pixels"] for row in standard_images})


def test_saliency_matches_reference(sample_examples, images, model, optima):
    reference = optima[logistic.BASELINE_C]
    test = get_labeled_examples(images, "test")
    expected = np.abs(
        (pixels(test) - reference.mean) / reference.scale * reference.solution[1:]
    ).mean(axis=0)
    actual = sorted(probes.saliency_map(sample_examples, model).collect())
    assert [row[:3] for row in actual] == [
        (row, column, len(test)) for row in range(28) for column in range(28)
    ]
    assert [row.saliency for row in actual] == pytest.approx(expected, abs=1e-4)
    assert (
        np.abs([row.share for row in actual] - expected / expected.sum()).sum() < 0.01
    )


def test_selection_maximises_auc_on_leak_free_validation_set(
    spark, images, selected, optima
):
    val = exclude_train_overlap(
        get_labeled_examples(images, "val"), get_labeled_examples(images, "train")
    )
    grid_results = sorted(selection.grid_search_table(spark, selected).collect())
    assert [row.val_auc for row in grid_results] == pytest.approx(
        [
            auc(labels(val), reference.score(pixels(val)))
            for reference in optima.values()
        ],
        abs=1e-3,
    )
    assert {row[-2:] for row in grid_results} == {
        (len(val), len(get_labeled_examples(images, "val")) - len(val))
    }
    (selected_row,) = (row for row in grid_results if row.selected)
    assert selected_row == max(grid_results, key=lambda row: row.val_auc)
    assert [row.threshold is not None for row in grid_results] == [
        row.selected for row in grid_results
    ]
    fpr, tpr = brute_force.compute_roc_curve(
        labels(val), optima[selected_row.C].score(pixels(val))
    )
    assert (
        selected_row.val_sensitivity + selected_row.val_specificity - 1
        == pytest.approx((tpr - fpr).max(), abs=1e-9)
    )


def test_ablation_matches_reference(sample_examples, images, selected):
    train = get_labeled_examples(images, "train")
    test = get_labeled_examples(images, "test")
    val = exclude_train_overlap(get_labeled_examples(images, "val"), train)
    feature_sets = {
        "std_intensity only": (1.0, lambda rows: brute_force.statistics(rows)[:, 1:2]),
        "5 global statistics": (1.0, brute_force.statistics),
        "784 pixels (baseline)": (selected.c, pixels),
    }
    pixel_scores_df = selection.score_held_out(sample_examples, selected.model)
    actual = probes.shortcut_ablation(
        sample_examples, selected, pixel_scores_df
    ).collect()
    assert {row.features for row in actual} == set(feature_sets)
    for name, *metrics in actual:
        c, extract_features = feature_sets[name]
        reference = ReferenceLogisticRegression(
            extract_features(train), labels(train), c
        )
        aucs = [
            auc(labels(rows), reference.score(extract_features(rows)))
            for rows in (val, test)
        ]
        assert metrics == pytest.approx([c, len(val), len(test), *aucs], abs=9e-4)


def test_test_split_affects_only_evaluation_metrics(spark, warehouse):
    rows = make_small_collection(train=45, val=15, test=15)
    metrics, dummy_metrics = baseline.train_baseline(
        make_df(spark, "images", rows), warehouse
    ).collect()
    train = get_labeled_examples(rows, "train")
    test = get_labeled_examples(rows, "test")
    scores = ReferenceLogisticRegression(pixels(train), labels(train), metrics.C).score(
        pixels(test)
    )
    confusion = Counter(zip(labels(test), scores >= metrics.threshold, strict=True))
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (
        confusion[0, 0],
        confusion[0, 1],
        confusion[1, 0],
        confusion[1, 1],
    )
    assert metrics.roc_auc == pytest.approx(auc(labels(test), scores))
    assert dummy_metrics == (
        "test (always pneumonia)",
        None,
        0.5,
        15,
        10 / 15,
        1,
        0,
        0.5,
        0.5,
        0,
        5,
        0,
        10,
    )
    assert (
        warehouse.table(baseline.MODEL_TABLE).read().filter("train_scale = 1").count()
        == 28
    )

    no_test_df = make_df(spark, "images", make_small_collection(train=45, val=15))
    no_test_metrics, _ = baseline.train_baseline(no_test_df, warehouse).collect()
    assert (no_test_metrics.C, no_test_metrics.threshold) == pytest.approx(
        (metrics.C, metrics.threshold), abs=1e-5
    )
    assert (no_test_metrics.n, no_test_metrics.accuracy, no_test_metrics.roc_auc) == (
        0,
        None,
        None,
    )


def test_stored_model_is_evaluated_without_refitting(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = make_small_collection(train=45, val=15, test=15)
    rows[45]["pixels"] = rows[0]["pixels"]
    baseline.store_selected_model(make_df(spark, "images", rows), warehouse)
    monkeypatch.delattr(logistic, "minimise")
    dummy_metrics, test_metrics, val_metrics = sorted(
        baseline.evaluate_stored_model(
            make_df(spark, "images", rows), warehouse
        ).collect()
    )
    assert dummy_metrics == (
        "always predict pneumonia (test)",
        None,
        0.5,
        15,
        10 / 15,
        1,
        0,
        0.5,
        0.5,
        0,
        5,
        0,
        10,
    )
    assert (test_metrics.scenario, val_metrics.scenario) == (
        "logistic regression (test)",
        "logistic regression (val, for comparison)",
    )
    assert (test_metrics.n, val_metrics.n) == (15, 14)

    scores = sorted(
        collect_rows(warehouse.table(baseline.SCORES_TABLE).read()),
        key=lambda row: list(row.values()),
    )
    reference = ReferenceLogisticRegression(
        pixels(rows[:45]), labels(rows[:45]), test_metrics.C
    )
    assert [row["score"] for row in scores] == pytest.approx(
        reference.score(pixels(rows[60:] + rows[46:60])), abs=1e-6
    )
    metrics_df = evaluation.classification_metrics(
        spark, write_tables(tmp_path / "data", scores=scores)
    )
    assert [row[2:] for row in sorted(metrics_df.collect())] == [
        test_metrics[2:],
        val_metrics[2:],
    ]
    row_counts = {
        name: warehouse.table(name).read().count()
        for name in ("confusion_matrix", "operating_point")
    }
    assert row_counts == {"confusion_matrix": 4, "operating_point": 2}


def test_site_holdout_matches_reference(spark, sample_dir, images):
    held_out_by_site = {
        row["hospital_id"]: row["held_out"]
        for row in read_rows(sample_dir, "hospitals")
    }
    eligible_rows = [
        row
        for row in brute_force.get_standard_images(images)
        if row["label"] in (0, 1) and row["hospital_id"] in held_out_by_site
    ]
    internal_rows = [
        row for row in eligible_rows if not held_out_by_site[row["hospital_id"]]
    ]
    train = get_labeled_examples(internal_rows, "train")
    reference = ReferenceLogisticRegression(
        pixels(train), labels(train), logistic.BASELINE_C
    )
    rows_by_site = {
        str(site): [row for row in eligible_rows if row["hospital_id"] == site]
        for site in held_out_by_site
        if held_out_by_site[site]
    }
    rows_by_site["internal"] = get_labeled_examples(internal_rows, "test")
    actual = models.site_holdout_evaluation(spark, sample_dir).collect()
    assert sorted(row.site for row in actual) == sorted(rows_by_site)
    for site, *metrics in actual:
        rows = exclude_train_overlap(
            exclude_train_overlap(rows_by_site[site], train), train, "patient_id"
        )
        assert metrics == pytest.approx(
            [
                len(train),
                len(rows),
                labels(rows).sum(),
                auc(labels(rows), reference.score(pixels(rows))),
            ],
            abs=5e-3,
        )


@pytest.mark.parametrize("pilot_rows", [1, 40, logistic.PILOT_ROWS])
def test_multinomial_fit_converges_when_pilot_sample_lacks_classes(
    spark, images, pilot_rows
):
    train = get_labeled_examples(images, "train")[:200]
    rows = [
        {**row, "label": 2 + index if index < 3 else row["label"]}
        for index, row in enumerate(train)
    ]
    test_pixels = pixels(get_labeled_examples(images, "test"))
    fitted_model = logistic.fit_multinomial(
        make_df(spark, "images", rows), "pixels", logistic.BASELINE_C, pilot_rows
    )
    reference_margins = brute_force.compute_softmax_margins(
        pixels(rows), labels(rows), test_pixels, logistic.BASELINE_C
    )
    actual, expected = (
        odds / odds.sum(axis=1, keepdims=True)
        for odds in np.exp([fitted_model.margins(test_pixels), reference_margins])
    )
    assert actual == pytest.approx(expected, abs=5e-3)


def test_source_predictability_matches_reference(spark, tmp_path):
    rows = make_small_collection(train=90, test=45)
    for index, row in enumerate(rows):
        site = [10, 9, 3, 10, 9, None][index % 6]
        marked_pixels = np.frombuffer(row["pixels"], np.uint8).reshape(28, 28).copy()
        marked_pixels[site or 0, :12] //= 2
        row.update(
            hospital_id=site,
            device_id=index % 3,
            pixels=marked_pixels.tobytes(),
            label=None,
        )
    rows += [
        {**rows[0], "split": "test", "split_index": 99},
        {**rows[-2], "split_index": 100, "hospital_id": 77},
    ]
    devices = [{"device_id": 0, "scanner_model": "only one"}, {"device_id": 1}]
    actual = dict(
        (row.target, row)
        for row in models.source_predictability(
            spark, write_tables(tmp_path, images=rows, devices=devices)
        ).collect()
    )

    train, test = (
        [row for row in rows if row["split"] == split and row["hospital_id"]]
        for split in ("train", "test")
    )
    test = exclude_train_overlap(test, train)
    y_train, y_test = (
        np.array([row["hospital_id"] for row in split_rows])
        for split_rows in (train, test)
    )
    accuracy = (
        brute_force.predict_softmax_classes(
            pixels(train), y_train, pixels(test), logistic.BASELINE_C
        )
        == y_test
    ).mean()
    assert actual["hospital"] == (
        "hospital",
        len(train),
        len(test),
        3,
        (y_test == 9).mean(),
        accuracy,
    )
    assert accuracy > actual["hospital"].majority_accuracy
    assert actual["scanner"] == ("scanner", 30, 15, 1, None, None)


@pytest.mark.parametrize(
    "query",
    [
        models.fit_logistic,
        models.score_images,
        models.select_model,
        models.baseline_training,
        models.stored_model_evaluation,
        models.shortcut_ablation,
        models.saliency_map,
        models.site_holdout_evaluation,
    ],
)
def test_returns_no_rows_when_train_split_lacks_a_class(spark, tmp_path, query):
    rows = [
        row
        for row in make_small_collection(train=6, val=6, test=6)
        if (row["split"], row["label"]) != ("train", 0)
    ]
    assert query(spark, write_tables(tmp_path, images=rows)).collect() == []


def test_selection_returns_none_when_validation_class_has_only_train_duplicates(spark):
    rows = make_small_collection(train=6, val=3)
    rows[6]["pixels"] = rows[0]["pixels"]
    assert selection.select_model(make_df(spark, "images", rows), [0.01]) is None
