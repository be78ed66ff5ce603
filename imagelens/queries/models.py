"""Queries that prepare features, fit the baseline model and check it for shortcut learning."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.jobs import baseline, safe_training
from imagelens.modeling import features, logistic, probes, selection
from imagelens.queries import inputs
from imagelens.sources.tables import read_table


def pixel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the labelled standard images into pixel vectors scaled to [0, 1]."""
    return features.pixel_features(inputs.load_examples(spark, data_dir))


def stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five global statistics per labelled standard image.

    Validation images that duplicate a training image are excluded.
    """
    return features.stat_features(inputs.load_examples(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale pixel vectors using statistics from the training set only."""
    return features.standardize_features(inputs.load_examples(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for training."""
    return features.class_weights(inputs.load_examples(spark, data_dir)).select(
        "label", "n_images", "weight"
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on standardised pixels and return its scaling and coefficients."""
    return logistic.model_to_table(
        spark, logistic.fit_baseline(inputs.load_images(spark, data_dir))
    )


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model and predict the probability of pneumonia for each standard image."""
    images = inputs.load_images(spark, data_dir)
    return logistic.score_images(images, logistic.fit_baseline(images))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation strength and decision threshold and return the grid search results.

    Validation images that also appear in the training set are excluded.
    """
    return selection.grid_search_table(
        spark, selection.select_model(inputs.load_examples(spark, data_dir))
    )


def baseline_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline model, evaluate it once on the test set and save it.

    Return its test metrics alongside those of a constant classifier.
    """
    return baseline.train_baseline(
        inputs.load_images(spark, data_dir), inputs.create_scratch_warehouse(spark)
    )


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the selected model, then evaluate it on the test and validation sets.

    A constant classifier is included for comparison.
    """
    images = inputs.load_images(spark, data_dir)
    warehouse = inputs.create_scratch_warehouse(spark)
    baseline.store_selected_model(images, warehouse)
    return baseline.evaluate_stored_model(images, warehouse)


def leakage_safe_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on patient-grouped splits with held-out hospitals and return each image's split, weight and score."""
    images, hospitals = inputs.load_tables(spark, data_dir, "images", "hospitals")
    return safe_training.train_leakage_safe_model(
        images, hospitals, inputs.create_scratch_warehouse(spark)
    )


def shortcut_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the pixel model's AUC is achievable with global brightness and contrast alone."""
    examples = inputs.load_examples(spark, data_dir)
    selected = selection.select_model(examples)
    scores = selection.score_held_out(examples, selected and selected.model)
    return probes.shortcut_ablation(examples, selected, scores)


def saliency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's contribution to the baseline model's predictions on the test set."""
    return probes.saliency_map(
        inputs.load_examples(spark, data_dir),
        logistic.fit_baseline(inputs.load_images(spark, data_dir)),
    )


def source_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the hospital and scanner can be predicted from pixels alone."""
    return probes.source_predictability(
        *inputs.load_tables(spark, data_dir, "images", "devices")
    )


def site_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline without the held-out hospitals and compare its AUC at each one with its internal test AUC."""
    return probes.site_holdout_evaluation(
        inputs.load_examples(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )
