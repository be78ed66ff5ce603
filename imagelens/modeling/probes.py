"""Shortcut-learning probes that test whether the baseline relies on signs of disease or on acquisition artefacts."""

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from imagelens.functions.pixels import is_standard, pixel_sha1
from imagelens.modeling.features import STAT_FEATURES, select_splits, stat_features
from imagelens.modeling.logistic import (
    BASELINE_C,
    LinearModel,
    fit_balanced,
    fit_baseline,
    fit_multinomial,
    predict_class,
    predict_probability,
)
from imagelens.modeling.scaling import sum_blocks
from imagelens.modeling.selection import ModelSelection
from imagelens.operators import roc
from imagelens.operators.leakage import drop_overlap
from imagelens.operators.profile import deduplicate_images
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import with_rank
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.tables import create_literal_df
from imagelens.spec import STANDARD_PIXELS, STANDARD_SIDE

PIXEL_MODEL = f"{STANDARD_PIXELS} pixels (baseline)"
STATISTICS_MODEL = f"{len(STAT_FEATURES)} global statistics"

# Models trained only on global statistics. With so few features, C needs no tuning.
_SHORTCUT_MODELS = {
    "std_intensity only": ("std_intensity",),
    STATISTICS_MODEL: STAT_FEATURES,
}
_SHORTCUT_C = 1.0

_ABLATION_SCHEMA = "features string, C double, n_val bigint, n_test bigint, val_auc double, test_auc double"
_SALIENCY_SCHEMA = (
    "pixel_row int, pixel_column int, n_test bigint, saliency double, share double"
)
_SOURCE_SCHEMA = "target string, n_train bigint, n_test bigint, n_classes bigint, majority_accuracy double, accuracy double"
_SITE_SCHEMA = (
    "site string, n_train bigint, n_images bigint, n_positive bigint, roc_auc double"
)
_INTERNAL_SITE = "internal"


def shortcut_ablation(
    examples: DataFrame, selection: ModelSelection | None, pixel_scores: DataFrame
) -> DataFrame:
    """Compare the val and test AUCs of models trained on global statistics with those of the selected pixel model."""
    spark = examples.sparkSession
    if selection is None:
        return create_literal_df(spark, [], _ABLATION_SCHEMA)
    statistics = materialize(stat_features(examples))

    def tag_scores(scores: DataFrame, name: str, c: float) -> DataFrame:
        return scores.select(
            lit(name).alias("features"), lit(c).alias("C"), "split", "label", "score"
        )

    def fit_and_score(name: str) -> DataFrame:
        subset = array(
            *(
                col("features")[STAT_FEATURES.index(feature)]
                for feature in _SHORTCUT_MODELS[name]
            )
        )
        rows = statistics.withColumn("features", subset)
        (model,) = fit_balanced(
            rows.filter("split = 'train'"), "features", [_SHORTCUT_C]
        )
        scored = rows.filter("split != 'train'").withColumn(
            "score", predict_probability(model, "features")
        )
        return tag_scores(scored, name, _SHORTCUT_C)

    shortcut_scores = run_concurrently(
        spark, *(functools.partial(fit_and_score, name) for name in _SHORTCUT_MODELS)
    )
    scores = functools.reduce(
        DataFrame.unionByName,
        shortcut_scores,
        tag_scores(pixel_scores, PIXEL_MODEL, selection.c),
    )
    group_columns = ["features", "C", "split"]
    return (
        roc.roc_auc(roc.roc_steps(scores, group_columns), group_columns)
        .groupBy("features", "C")
        .agg(
            expr("sum(if(split = 'val', n_negative + n_positive, 0)) AS n_val"),
            expr("sum(if(split = 'test', n_negative + n_positive, 0)) AS n_test"),
            expr("max(roc_auc) FILTER (WHERE split = 'val') AS val_auc"),
            expr("max(roc_auc) FILTER (WHERE split = 'test') AS test_auc"),
        )
    )


def saliency_map(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Compute each pixel's mean absolute contribution to the log-odds on the test split, and its share of the total."""

    def sum_contributions(block: np.ndarray) -> np.ndarray:
        total = np.abs(model.scaler.standardize(block) * model.coefficients).sum(axis=0)
        return np.stack([np.full_like(total, len(block)), total])

    sums = (
        sum_blocks(select_splits(examples, "test"), "pixels", sum_contributions)
        if model
        else None
    )
    rows = []
    if sums is not None:
        n_test = round(sums[0, 0])
        saliency = sums[1] / sums[0]
        total_saliency = saliency.sum()
        rows = [
            (
                *divmod(pixel_index, STANDARD_SIDE),
                n_test,
                value,
                value / total_saliency if total_saliency else None,
            )
            for pixel_index, value in enumerate(saliency)
        ]
    return create_literal_df(examples.sparkSession, rows, _SALIENCY_SCHEMA)


def source_predictability(images: DataFrame, devices: DataFrame) -> DataFrame:
    """Measure how well pixels alone predict the hospital and scanner model, against a majority-class baseline."""
    standard_images = images.filter(is_standard()).withColumn(
        "pixel_sha1", pixel_sha1()
    )
    scanners = devices.select("device_id", col("scanner_model").alias("source"))
    sources = {
        "hospital": standard_images.withColumn("source", col("hospital_id")),
        "scanner": lookup(standard_images, scanners, ["device_id"]),
    }
    jobs = (
        functools.partial(
            _evaluate_source_classifier, target, rows.dropna(subset="source")
        )
        for target, rows in sources.items()
    )
    return create_literal_df(
        images.sparkSession,
        run_concurrently(images.sparkSession, *jobs),
        _SOURCE_SCHEMA,
    )


def site_holdout_evaluation(examples: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Train without the held-out hospitals, then report the AUC for each one and for the other hospitals' test images.

    Images that share pixels or a patient with the training images are excluded from evaluation.
    """
    spark = examples.sparkSession
    site = expr(f"if(held_out, string(hospital_id), '{_INTERNAL_SITE}') AS site")
    examples_with_site = lookup(
        examples, hospitals.select("hospital_id", "held_out", site), ["hospital_id"]
    )
    examples_with_site = examples_with_site.withColumn("pixel_sha1", pixel_sha1())
    model = fit_baseline(examples_with_site.filter("NOT held_out"))
    if model is None:
        return create_literal_df(spark, [], _SITE_SCHEMA)

    train = deduplicate_images(
        examples_with_site.filter("NOT held_out AND split = 'train'")
    )
    train = materialize(train.select("pixel_sha1", "patient_id"))
    scored = examples_with_site.filter("held_out OR split = 'test'").withColumn(
        "score", predict_probability(model)
    )
    scored = materialize(
        deduplicate_images(scored).select("site", "label", "score", *train.columns)
    )
    unseen = drop_overlap(
        drop_overlap(scored, train, "pixel_sha1"), train, "patient_id"
    )
    sites = (
        hospitals.filter("held_out")
        .select(site)
        .union(create_literal_df(spark, [[_INTERNAL_SITE]], "site string"))
    )
    return sites.join(
        roc.roc_auc(roc.roc_steps(unseen, ["site"]), ["site"]), "site", "left"
    ).selectExpr(
        "site",
        f"{train.count()}L AS n_train",
        "coalesce(n_negative + n_positive, 0) AS n_images",
        "coalesce(n_positive, 0) AS n_positive",
        "roc_auc",
    )


def _evaluate_source_classifier(target: str, images: DataFrame) -> tuple:
    """Compute one row of `source_predictability` from images with `source` and `pixel_sha1` columns."""
    train = images.filter("split = 'train'")
    # Index classes by descending frequency, so class 0 is the majority class.
    ranked = with_rank(
        deduplicate_images(train).groupBy("source").count(),
        [],
        [-col("count"), "source"],
        "place",
    )
    classes = materialize(ranked.selectExpr("source", "count", "place - 1 AS class"))
    n_classes, n_train = classes.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    labelled = lookup(select_splits(images, "train"), classes, ["source"]).withColumn(
        "label", col("class")
    )
    model = fit_multinomial(labelled, "pixels", BASELINE_C)

    predictions = images.filter("split = 'test'").withColumn(
        "guess", predict_class(model) if model else lit(0)
    )
    predictions = materialize(
        deduplicate_images(predictions).select("source", "guess", "pixel_sha1")
    )
    unseen = drop_overlap(predictions, train, "pixel_sha1")
    results = lookup(unseen, classes, ["source"], "left")
    n_test, *correct_counts = results.selectExpr(
        "count(*)", "count_if(class = 0)", "count_if(class = guess)"
    ).first()
    return (
        target,
        n_train,
        n_test,
        n_classes,
        *(n / n_test if model and n_test else None for n in correct_counts),
    )
