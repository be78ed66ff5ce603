"""L2-regularised logistic regression on standardised features.

A model minimises half the sum of its squared coefficients plus C times the sum of its weighted losses.
The intercept is not penalised.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from imagelens.functions.matrices import iter_feature_blocks, map_features
from imagelens.functions.pixels import is_standard
from imagelens.modeling.descent import (
    PilotSample,
    loss_and_gradient,
    minimise,
    minimise_multinomial,
    multinomial_loss_and_gradient,
)
from imagelens.modeling.features import labelled_examples, select_splits
from imagelens.modeling.scaling import (
    Scaler,
    first_feature_vector,
    fit_scaler,
    fit_scaler_and_correlation,
    sum_blocks,
)
from imagelens.operators.profile import deduplicate_images
from imagelens.plans.lineage import materialize
from imagelens.sources.tables import create_literal_df

BASELINE_C = 0.01

# Maximum rows collected for the pilot sample (per class for binary models). The fit itself uses all rows.
PILOT_ROWS = 8192

# Below this many rows per task, scheduling overhead exceeds compute time on every pass.
_MIN_TASK_ROWS = 2000

_INTERCEPT_INDEX = -1
_MODEL_SCHEMA = (
    "feature_index int, train_mean double, train_scale double, coefficient double"
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted scaler with coefficients and intercepts: one row for a binary model, otherwise one per class."""

    scaler: Scaler
    coefficients: np.ndarray
    intercepts: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute the log-odds for a block of raw feature rows, with one column per row of coefficients."""
        # Unlike a BLAS product, einsum rounds the same way at every row position, so duplicates get identical scores.
        return (
            np.einsum("ij,kj->ik", self.scaler.standardize(features), self.coefficients)
            + self.intercepts
        )


def predict_probabilities(models: Sequence[LinearModel], column: str) -> Column:
    """Return an array column with each binary model's predicted probability of label 1."""

    def predict_block(block: np.ndarray) -> np.ndarray:
        margins = np.hstack([model.margins(block) for model in models])
        return np.exp(-np.logaddexp(0, -margins))

    return map_features(column, predict_block)


def predict_probability(model: LinearModel, column: str = "pixels") -> Column:
    """Return a binary model's predicted probability of label 1."""
    return predict_probabilities([model], column)[0]


def predict_class(model: LinearModel, column: str = "pixels") -> Column:
    """Return the most likely class under a multinomial model."""
    return map_features(
        column,
        lambda block: model.margins(block).argmax(axis=1, keepdims=True),
        "bigint",
    )[0]


def fit_balanced(
    train: DataFrame,
    column: str,
    c_values: Sequence[float],
    pilot_rows: int = PILOT_ROWS,
) -> list[LinearModel]:
    """Fit one binary model per C with balanced class weights. Return an empty list if a class is missing."""
    return _fit_binary(
        train.withColumn("weight", lit(1.0)), column, c_values, pilot_rows, balance=True
    )


def fit_weighted(
    train: DataFrame, column: str, c_values: Sequence[float]
) -> list[LinearModel]:
    """Fit one binary model per C with sample weights from `weight`. Return an empty list if a class is missing."""
    return _fit_binary(train, column, c_values, PILOT_ROWS, balance=False)


def fit_multinomial(
    train: DataFrame, column: str, c: float, pilot_rows: int = PILOT_ROWS
) -> LinearModel | None:
    """Fit an unweighted multinomial model, or return None if there are fewer than two classes.

    Labels must be consecutive integers starting at 0.
    """
    rows = materialize(train.select("label", column))
    counts = (
        rows.groupBy("label").count().toArrow().sort_by("label")["count"].to_numpy()
    )
    if len(counts) < 2:
        return None
    n_rows = int(counts.sum())
    rows = rows.coalesce(math.ceil(n_rows / _MIN_TASK_ROWS))
    sample = (
        rows.sample(min(pilot_rows / n_rows, 1.0), seed=0).limit(pilot_rows).toArrow()
    )
    scaler, correlation = fit_scaler_and_correlation(
        rows, column, first_feature_vector(rows, column)
    )

    # Use the overall feature mean as a placeholder row for each class missing from the sample.
    missing_labels = np.setdiff1d(np.arange(len(counts)), sample["label"])
    blocks = [
        block
        for chunk in sample[column].chunks
        if len(chunk)
        for block in iter_feature_blocks(chunk)
    ]
    features = scaler.standardize(
        np.vstack([*blocks, np.tile(scaler.mean, (len(missing_labels), 1))])
    )
    labels = np.r_[sample["label"].to_numpy(), missing_labels]
    pilot = PilotSample(
        features, labels, (counts / np.bincount(labels))[labels], len(labels) / n_rows
    )

    def evaluate_dataset(point: np.ndarray) -> np.ndarray:
        def evaluate_block(block: np.ndarray, block_labels: np.ndarray) -> np.ndarray:
            return multinomial_loss_and_gradient(
                point, scaler.standardize(block), block_labels, np.ones(len(block))
            )

        return sum_blocks(rows, column, evaluate_block, "label")

    optimum = minimise_multinomial(evaluate_dataset, pilot, correlation, 1 / c)
    return LinearModel(scaler, optimum[:, 1:], optimum[:, 0])


def fit_baseline(images: DataFrame, c: float = BASELINE_C) -> LinearModel | None:
    """Fit the class-balanced pixel model on labelled standard train images. Return None if a class is missing."""
    return next(
        iter(
            fit_balanced(
                select_splits(labelled_examples(images), "train"), "pixels", [c]
            )
        ),
        None,
    )


def score_images(images: DataFrame, model: LinearModel | None) -> DataFrame:
    """Predict the probability of pneumonia for each standard image. Return no rows if `model` is None."""
    standard_images = images.filter(is_standard() if model else lit(False))
    scored = standard_images.withColumn(
        "score", predict_probability(model) if model else lit(None).cast("double")
    )
    return deduplicate_images(scored).select("image_id", "split", "label", "score")


def model_to_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialise a binary model as one row per feature, plus an intercept row at index -1.

    Returns no rows if `model` is None.
    """
    rows = []
    if model:
        feature_params = zip(
            model.scaler.mean, model.scaler.scale, model.coefficients[0], strict=True
        )
        rows.append((_INTERCEPT_INDEX, None, None, model.intercepts[0]))
        rows.extend((index, *row) for index, row in enumerate(feature_params))
    return create_literal_df(spark, rows, _MODEL_SCHEMA)


def model_from_table(table: DataFrame) -> LinearModel | None:
    """Deserialise a model from `model_to_table` output. Return None if the table is empty."""
    rows = sorted(table.collect())
    if not rows:
        return None
    _, mean, scale, coefficients = np.array(rows[1:]).T.copy()
    return LinearModel(
        Scaler(mean, scale), coefficients[None, :], np.array([rows[0].coefficient])
    )


def _fit_binary(
    train: DataFrame,
    column: str,
    c_values: Sequence[float],
    pilot_rows: int,
    balance: bool,
) -> list[LinearModel]:
    # Materialise the compact rows once, so that losing an executor only requires rereading its partitions.
    rows = materialize(train.select("label", "weight", column))
    counts = dict(rows.groupBy("label").count().collect())
    if len(counts) < 2:
        return []
    n_rows = sum(counts.values())
    rows = rows.coalesce(math.ceil(n_rows / _MIN_TASK_ROWS))
    if balance:
        rows = rows.withColumn(
            "weight", expr(f"{n_rows}D / 2 / if(label = 1, {counts[1]}, {counts[0]})")
        )

    fractions = {label: min(pilot_rows / count, 1.0) for label, count in counts.items()}
    strata = [
        rows.filter(f"label = {label}")
        .sample(fractions[label], seed=0)
        .limit(pilot_rows)
        for label in (0, 1)
    ]
    sample = DataFrame.union(*strata).toArrow().combine_chunks()
    features = np.concatenate(list(iter_feature_blocks(sample[column].chunk(0))))
    labels = sample["label"].to_numpy()
    scaler = fit_scaler(rows, column, features[0])
    weights = (
        sample["weight"].to_numpy()
        * (np.array([counts[0], counts[1]]) / np.bincount(labels))[labels]
    )
    pilot = PilotSample(
        scaler.standardize(features), labels, weights, len(labels) / n_rows
    )

    def evaluate_dataset(points: np.ndarray) -> np.ndarray:
        def evaluate_block(
            block: np.ndarray, *labels_and_weights: np.ndarray
        ) -> np.ndarray:
            return loss_and_gradient(
                points, scaler.standardize(block), *labels_and_weights
            )

        return sum_blocks(rows, column, evaluate_block, "label", "weight")

    optima = minimise(evaluate_dataset, pilot, [1 / c for c in c_values])
    return [LinearModel(scaler, point[None, 1:], point[:1]) for point in optima]
