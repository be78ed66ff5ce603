"""Tests for paired AUC differences against a pairwise reference, and calibration against hand-computed values."""

import numpy as np
import pytest

from imagelens.operators.calibration import score_calibration
from imagelens.operators.challengers import auc_differences, select_champion
from imagelens.operators.evaluation import CURVE
from tests.support import make_df


def make_score_rows(model_name: str, split: str, labels, scores) -> list[dict]:
    return [
        {
            "model_name": model_name,
            "split": split,
            "split_index": index,
            "label": label,
            "score": score,
        }
        for index, (label, score) in enumerate(zip(labels, scores, strict=True))
    ]


def test_auc_differences_match_pairwise_reference_on_shared_images(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=60)
    strong_scores, weak_scores = (
        np.round((labels * separation + rng.random(60)) / 2, 1)
        for separation in (0.6, 0.1)
    )
    rows = make_score_rows("strong", "val", labels, strong_scores) + make_score_rows(
        "twin", "val", labels, strong_scores
    )
    rows += make_score_rows(
        "weak", "val", labels[:50], weak_scores[:50]
    ) + make_score_rows("lone", "val", labels[:1], [0.5])
    scores_df = make_df(
        spark, "scores", rows + make_score_rows("weak", "test", [0, 1], [0, 1])
    )
    assert select_champion(scores_df) == "strong"
    single_image_row, identical_model_row, weak_model_row = sorted(
        auc_differences(scores_df, "strong").collect()
    )

    is_positive = labels[:50] == 1
    challenger_concordance, champion_concordance = (
        (np.sign(scores[is_positive, None] - scores[~is_positive]) + 1) / 2
        for scores in (weak_scores[:50], strong_scores[:50])
    )
    diffs = challenger_concordance - champion_concordance
    std_error = np.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (diffs.mean(axis=0), diffs.mean(axis=1))
        )
    )
    confidence_interval = (
        diffs.mean() - 1.96 * std_error,
        diffs.mean() + 1.96 * std_error,
    )
    assert weak_model_row[:5] == (
        "weak",
        "val",
        "strong",
        (~is_positive).sum(),
        is_positive.sum(),
    )
    assert weak_model_row[5:] == pytest.approx(
        (
            challenger_concordance.mean(),
            champion_concordance.mean(),
            diffs.mean(),
            std_error,
            *confidence_interval,
        )
    )
    assert identical_model_row[7:] == (0, 0, 0, 0)
    assert single_image_row[5:] == (None,) * 6


def test_calibration_bins_include_lower_bound_and_last_bin_includes_upper_bound(spark):
    scores_df = make_df(
        spark, "scores", make_score_rows("a", "test", [0, 1, 0, 1], [0, 0.25, 0.5, 1])
    )
    calibration_error = (0.375 + 0.25) / 2
    brier_score = (0.75**2 + 0.5**2) / 4
    assert sorted(score_calibration(scores_df, CURVE, n_bins=2).collect()) == [
        ("a", "test", 0, 2, 0.125, 0.5, -0.375, calibration_error, brier_score),
        ("a", "test", 1, 2, 0.75, 0.5, 0.25, calibration_error, brier_score),
    ]
