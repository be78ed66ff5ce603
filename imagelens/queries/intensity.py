"""Queries on class balance, intensity differences and outlier images."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.operators import classes, outliers, sketches
from imagelens.queries import inputs


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise class balance per split and overall."""
    return classes.split_summary(inputs.load_profiles(spark, data_dir))


def intensity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of five per-image statistics by class."""
    return classes.intensity_by_class(inputs.load_standard_profiles(spark, data_dir))


def class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and variance of brightness and contrast for each label, per split and overall."""
    return classes.class_moments(inputs.load_standard_profiles(spark, data_dir))


def intensity_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's d between the classes for brightness and contrast, per split and overall."""
    return classes.intensity_effect_size(inputs.load_standard_profiles(spark, data_dir))


def intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density histograms of brightness and contrast using shared bins."""
    return classes.intensity_histogram(inputs.load_standard_profiles(spark, data_dir))


def robust_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brightness and contrast z-scores for each standard image using the median and scaled MAD."""
    return outliers.robust_z_scores(
        inputs.load_standard_profiles(spark, data_dir), ["image_id", "split"]
    )


def unusual_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images with extremely low or high brightness or contrast, ranked within each outlier reason."""
    return outliers.unusual_images(
        inputs.load_standard_profiles(spark, data_dir)
    ).orderBy("reason", "rank_in_reason")


def unusual_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of standard images that are outliers."""
    return outliers.unusual_share(inputs.load_standard_profiles(spark, data_dir))


def unusual_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate outlier images by reason and class."""
    return outliers.unusual_by_class(inputs.load_standard_profiles(spark, data_dir))


def typical_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most typical images, with their pixels."""
    return outliers.typical_images(
        inputs.load_standard_profiles(spark, data_dir),
        inputs.load_images(spark, data_dir),
    )


def outlier_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four distinct outlier images per reason, with their pixels."""
    outlier_images = outliers.unusual_images(
        inputs.load_standard_profiles(spark, data_dir)
    )
    return outliers.outlier_exemplars(
        outlier_images, inputs.load_images(spark, data_dir)
    )


def approx_intensity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of five per-image statistics by hospital and class."""
    return sketches.approx_intensity_quartiles(
        inputs.load_standard_profiles(spark, data_dir)
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate outlier fences for brightness and contrast and count the images outside them."""
    return sketches.approx_outlier_fences(
        inputs.load_standard_profiles(spark, data_dir)
    )
