"""Tests for sketch and bootstrap error bounds, on data large enough to trigger compression."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from imagelens.operators import bootstrap, roc
from imagelens.operators.classes import COMPARED_STATISTICS
from tests import brute_force


@pytest.fixture(scope="module")
def profiles() -> pd.DataFrame:
    rng, n_rows = np.random.default_rng(0), 150_000
    statistics = {
        name: rng.standard_t(3, n_rows).round(index * 2)
        for index, name in enumerate(reversed(COMPARED_STATISTICS))
    }
    hospital_ids = pd.array([2, 3, 3, None, *[1] * (n_rows - 4)], "Int64")
    return pd.DataFrame(
        {
            "hospital_id": hospital_ids,
            "label_name": rng.choice(["normal", "pneumonia"], n_rows),
            **statistics,
        }
    )


def from_pandas(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def make_scores(group_specs: dict[str, tuple[int, int, float, int]]) -> pd.DataFrame:
    """Generate labelled scores for each group from its (n_negatives, n_positives, separation, decimals) spec."""
    rng, group_pdfs = np.random.default_rng(1), []
    for name, (n_negatives, n_positives, separation, decimals) in group_specs.items():
        labels = np.repeat([0, 1], [n_negatives, n_positives])
        group_pdfs.append(
            pd.DataFrame(
                {
                    "name": name,
                    "label": labels,
                    "score": rng.normal(labels * separation).round(decimals),
                }
            )
        )
    return pd.concat(group_pdfs)


def compute_rank_auc(negatives: np.ndarray, positives: np.ndarray) -> float:
    sorted_negatives = np.sort(negatives)
    return (
        sum(
            np.searchsorted(sorted_negatives, positives, side).mean()
            for side in ("left", "right")
        )
        / 2
        / len(sorted_negatives)
    )


def test_bootstrap_interval_matches_row_level_resampling(spark, crowded_spark):
    group_specs = {
        "large": (900, 2500, 1.5, 9),
        "few negatives": (12, 2000, 1, 9),
        "near perfect": (800, 800, 4.5, 9),
        "tied": (90, 60, 1, 0),
        "tiny": (3, 3, 1, 9),
    }
    scores = make_scores(
        {**group_specs, "constant": (5, 5, 0, -3), "one class": (0, 9, 1, 9)}
    )
    intervals, rerun_intervals = (
        sorted(
            bootstrap.auc_confidence_intervals(
                roc.roc_steps(from_pandas(session, scores), ["name"]), ["name"]
            ).collect()
        )
        for session in (spark, crowded_spark)
    )
    assert intervals == rerun_intervals
    assert {row.name for row in intervals} == {*group_specs, "constant"}
    rng = np.random.default_rng(2)
    for row in intervals:
        class_scores = [
            scores.score[(scores.name == row.name) & (scores.label == label)].to_numpy()
            for label in (0, 1)
        ]
        if row.name == "tiny":
            resamples = itertools.product(
                *(itertools.product(values, repeat=3) for values in class_scores)
            )
        else:
            resamples = (
                [rng.choice(values, len(values)) for values in class_scores]
                for _ in range(3000)
            )
        low, high = np.quantile(
            [compute_rank_auc(*resample) for resample in resamples], [0.025, 0.975]
        )
        assert row.roc_auc == pytest.approx(
            brute_force.auc(
                np.repeat([0, 1], list(map(len, class_scores))),
                np.concatenate(class_scores),
            )
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=(high - low) / 10 + 2e-4
        )
