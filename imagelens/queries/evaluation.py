"""Queries that evaluate scores from external classifiers."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.operators import (
    bootstrap,
    calibration,
    challengers,
    evaluation,
    roc,
    sketches,
)
from imagelens.operators.evaluation import CURVE, MODEL
from imagelens.operators.profile import deduplicate_images
from imagelens.queries import inputs


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per classifier and split, dropping redundant points."""
    return roc.roc_curve(
        roc.roc_steps(inputs.load_scores(spark, data_dir), CURVE, with_corners=True),
        CURVE,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per classifier and split."""
    return roc.roc_auc(_load_roc_steps(spark, data_dir), CURVE)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve with 101 points per classifier and split, regardless of input size."""
    return sketches.approx_roc_curve(inputs.load_scores(spark, data_dir), CURVE)


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the AUC per classifier and split."""
    return bootstrap.auc_confidence_intervals(_load_roc_steps(spark, data_dir), CURVE)


def auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's AUC difference from the champion, with a paired 95% confidence interval.

    The champion is the best classifier on the validation set.
    """
    scores = inputs.load_scores(spark, data_dir)
    return challengers.auc_differences(scores, challengers.select_champion(scores))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability curve, calibration error and Brier score per classifier and split."""
    return calibration.score_calibration(inputs.load_scores(spark, data_dir), CURVE)


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each classifier's sensitivity plus specificity on the validation set."""
    return roc.youden_threshold(
        roc.roc_steps(
            inputs.load_scores(spark, data_dir).filter("split = 'val'"), MODEL
        ),
        MODEL,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per classifier and split at the threshold tuned on the validation set."""
    return evaluation.classification_metrics(
        evaluation.roc_steps_with_threshold(inputs.load_scores(spark, data_dir))
    )


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split metrics on the labelled standard images for a baseline that always predicts pneumonia."""
    return evaluation.constant_baseline(
        deduplicate_images(inputs.load_examples(spark, data_dir)), ["split"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per classifier and split, with row-normalised proportions."""
    return evaluation.confusion_matrix(classification_metrics(spark, data_dir))


def rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each classifier's accuracy, sensitivity and specificity."""
    return evaluation.rate_confidence_intervals(classification_metrics(spark, data_dir))


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's ROC operating point at the threshold tuned on the validation set."""
    return evaluation.operating_point(
        evaluation.roc_steps_with_threshold(
            inputs.load_scores(spark, data_dir), with_corners=True
        )
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's test metrics with an always-positive baseline and its leakage-free validation metrics."""
    return evaluation.model_comparison(
        inputs.load_scores(spark, data_dir), inputs.load_images(spark, data_dir)
    )


def misclassified_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's test errors, most confident first, with provenance and image statistics."""
    return evaluation.misclassified_images(
        inputs.load_scores(spark, data_dir), inputs.load_images(spark, data_dir)
    )


def leakage_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates of training images and patient overlap inflate each classifier's AUC."""
    return evaluation.leakage_inflation(
        inputs.load_scores(spark, data_dir), inputs.load_images(spark, data_dir)
    )


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's test metrics by hospital, scanner and month."""
    return evaluation.metrics_by_source(
        inputs.load_scores(spark, data_dir),
        *inputs.load_tables(spark, data_dir, "images", "devices")
    )


def _load_roc_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_steps(inputs.load_scores(spark, data_dir), CURVE)
