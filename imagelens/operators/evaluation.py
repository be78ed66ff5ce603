"""Evaluate classifiers at the threshold selected on the validation split. A score at or above it predicts pneumonia.

Throughout, `scores` is the output of `roc.usable_scores` and `steps` is the result of applying `roc.roc_steps` to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from imagelens.functions.identity import image_id
from imagelens.functions.pixels import pixel_sha1
from imagelens.operators import roc
from imagelens.operators.leakage import flag_overlap, drop_overlap
from imagelens.operators.profile import deduplicate_images, profile_images
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import with_rank
from imagelens.spec import CLASS_NAMES, IMAGE_KEY, TOTAL, UNKNOWN

MODEL = ("model_name",)
CURVE = (*MODEL, "split")

# Fallback for models whose threshold cannot be selected on the validation split.
DEFAULT_THRESHOLD = 0.5

# Scenario name for the test baseline that always predicts pneumonia.
CONSTANT_SCENARIO = "test (always pneumonia)"

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def validation_thresholds(steps: DataFrame) -> DataFrame:
    """Return the Youden threshold on the validation split for each model that has both classes there."""
    return roc.youden_threshold(steps.filter("split = 'val'"), MODEL).select(
        *MODEL, "threshold"
    )


def with_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the model's `threshold` to each row, falling back to DEFAULT_THRESHOLD."""
    return lookup(df, thresholds, MODEL, "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )


def roc_steps_with_threshold(
    scores: DataFrame, with_corners: bool = False
) -> DataFrame:
    """Compute ROC steps per model and split, and add each model's validation threshold."""
    steps = materialize(roc.roc_steps(scores, CURVE, with_corners))
    return with_threshold(steps, validation_thresholds(steps))


def classification_metrics(
    steps_with_threshold: DataFrame, by: Sequence[str] = CURVE
) -> DataFrame:
    """Compute confusion counts, rates and AUC per group. Rates that depend on a missing class are null."""
    counts = steps_with_threshold.groupBy(*by, "threshold").agg(
        roc.auc_aggregate().alias("roc_auc"),
        expr("sum(if(score < threshold, negatives, 0)) AS tn"),
        expr("sum(if(score < threshold, 0, negatives)) AS fp"),
        expr("sum(if(score < threshold, positives, 0)) AS fn"),
        expr("sum(if(score < threshold, 0, positives)) AS tp"),
    )
    return _with_rates(counts, by)


def constant_baseline(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `classification_metrics` for an always-pneumonia baseline, to show how accuracy alone can mislead."""
    counts = labels.groupBy(*by).agg(
        expr("count_if(label = 0) AS fp"), expr("count_if(label = 1) AS tp")
    )
    baseline = counts.selectExpr(
        "*",
        f"{DEFAULT_THRESHOLD}D AS threshold",
        "if(fp > 0 AND tp > 0, 0.5D, NULL) AS roc_auc",
        "0L AS tn",
        "0L AS fn",
    )
    return _with_rates(baseline, by)


def confusion_matrix(metrics: DataFrame, by: Sequence[str] = CURVE) -> DataFrame:
    """Unpivot each `classification_metrics` row into four cells, each with its share of the actual class."""
    normal, pneumonia = (f"'{name}'" for name in CLASS_NAMES.values())
    cells_expr = f"""stack(4,
        {normal}, {normal}, tn, tn + fp,
        {normal}, {pneumonia}, fp, tn + fp,
        {pneumonia}, {normal}, fn, fn + tp,
        {pneumonia}, {pneumonia}, tp, fn + tp) AS (actual, predicted, n, n_actual)"""
    return (
        metrics.selectExpr(*by, cells_expr)
        .withColumn("row_share", try_divide("n", "n_actual"))
        .drop("n_actual")
    )


def rate_confidence_intervals(
    metrics: DataFrame, by: Sequence[str] = CURVE
) -> DataFrame:
    """Compute 95% normal-approximation intervals for accuracy, sensitivity and specificity, clipped to [0, 1]."""
    trials_expr = """stack(3,
        'accuracy', n, tn + tp,
        'sensitivity', fn + tp, tp,
        'specificity', tn + fp, tn) AS (metric, n_trials, n_correct)"""
    rates = metrics.selectExpr(*by, trials_expr).withColumn(
        "rate", try_divide("n_correct", "n_trials")
    )
    margin = f"{Z_95}D * sqrt(try_divide(rate * (1 - rate), n_trials))"
    return rates.selectExpr(
        "*",
        f"if(rate - {margin} < 0, 0, rate - {margin}) AS ci_low",
        f"if(rate + {margin} > 1, 1, rate + {margin}) AS ci_high",
    )


def operating_point(
    steps_with_threshold: DataFrame, by: Sequence[str] = CURVE
) -> DataFrame:
    """Return the point on each plotted ROC curve nearest the chosen threshold. Ties go to the higher threshold."""
    group_cols = [*by, "chosen_threshold"]
    points = roc.curve_points(
        steps_with_threshold.withColumnRenamed("threshold", "chosen_threshold"),
        group_cols,
    )
    distance = "if(threshold = chosen_threshold, 0, abs(threshold - chosen_threshold))"
    nearest = f"min_by(struct(threshold AS point_threshold, fpr, tpr), struct({distance}, -threshold)) AS nearest"
    return (
        points.groupBy(*group_cols).agg(expr(nearest)).select(*group_cols, "nearest.*")
    )


def model_comparison(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compare each model's test metrics with the constant baseline and its own leak-free validation metrics."""
    hashes = _image_hashes(images.filter("split IN ('train', 'val')"))
    val = scores.filter("split = 'val'").join(
        hashes.filter("split = 'val'").distinct(), list(IMAGE_KEY), "left"
    )
    clean_val = drop_overlap(
        materialize(val), hashes.filter("split = 'train'"), "pixel_sha1"
    )
    test = scores.filter("split = 'test'")
    metrics = materialize(
        classification_metrics(
            roc_steps_with_threshold(test.unionByName(clean_val.select(*test.columns)))
        )
    )
    baseline = constant_baseline(
        test.withColumn("split", lit(CONSTANT_SCENARIO)), CURVE
    )
    # A non-null validation AUC means both classes were available for threshold selection.
    valid_models = (
        metrics.filter("split = 'test' OR roc_auc IS NOT NULL")
        .groupBy(*MODEL)
        .count()
        .filter("count = 2")
    )
    comparison = metrics.unionByName(baseline).join(
        valid_models, list(MODEL), "left_semi"
    )
    return comparison.withColumnRenamed("split", "scenario")


def misclassified_images(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Return each model's misclassified test images with their metadata, ranked by descending confidence."""
    test = with_threshold(
        scores.filter("split = 'test'"), _thresholds_from_scores(scores)
    )
    errors = test.filter("int(score >= threshold) != label").withColumn(
        "error", expr("if(label = 0, 'false positive', 'false negative')")
    )
    ranked = with_rank(
        errors,
        [*MODEL, "error"],
        [expr("if(label = 0, -score, score)"), "split_index"],
        "rank",
    )
    detail_cols = [
        "hospital_id",
        "device_id",
        "mean_intensity",
        "std_intensity",
        "frac_black",
    ]
    profiles = profile_images(images.filter("split = 'test'")).select(
        *IMAGE_KEY, *detail_cols
    )
    enriched = ranked.join(profiles, list(IMAGE_KEY), "left")
    return enriched.select(
        *MODEL, image_id().alias("image_id"), "error", "rank", "score", *detail_cols
    )


def leakage_inflation(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compare AUC on all scored images, excluding duplicates of train images, and also excluding train patients."""
    hashes = _image_hashes(images, "patient_id")
    train = hashes.filter("split = 'train'")
    non_train = hashes.filter("split != 'train'")
    flagged = flag_overlap(
        flag_overlap(non_train, train, "pixel_sha1", "copied"),
        train,
        "patient_id",
        "seen",
    )
    leakage_flags = flagged.select(*IMAGE_KEY, "copied", "seen").distinct()
    subsets = {
        "all": "true",
        "no_copy": "NOT copied",
        "clean": "NOT copied AND NOT seen",
    }
    stack_args = ", ".join(
        f"'{subset}', {condition}" for subset, condition in subsets.items()
    )
    subset_scores = scores.join(leakage_flags, list(IMAGE_KEY)).selectExpr(
        *CURVE,
        "label",
        "score",
        f"stack({len(subsets)}, {stack_args}) AS (subset, is_member)",
    )
    group_cols = [*CURVE, "subset"]
    subset_aucs = roc.roc_auc(
        roc.roc_steps(subset_scores.filter("is_member"), group_cols), group_cols
    )
    agg_exprs = []
    for subset in subsets:
        agg_exprs.append(
            expr(
                f"sum(if(subset = '{subset}', n_negative + n_positive, 0)) AS n_{subset}"
            )
        )
        agg_exprs.append(
            expr(f"max(roc_auc) FILTER (WHERE subset = '{subset}') AS auc_{subset}")
        )
    return (
        subset_aucs.groupBy(*CURVE)
        .agg(*agg_exprs)
        .withColumn("inflation", expr("auc_all - auc_clean"))
    )


def metrics_by_source(
    scores: DataFrame, images: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each model's test metrics by hospital, by scanner, by month and overall."""
    sources = deduplicate_images(images.filter("split = 'test'")).select(
        *IMAGE_KEY, "hospital_id", "device_id", "study_date"
    )
    sources = lookup(
        sources, devices.select("device_id", "scanner_model"), ["device_id"], "left"
    )
    dimensions_expr = f"""stack(4,
        'hospital', string(hospital_id),
        'scanner', scanner_model,
        'month', date_format(study_date, 'yyyy-MM'),
        '{TOTAL}', '{TOTAL}') AS (dimension, level)"""
    test = scores.filter("split = 'test'").join(sources, list(IMAGE_KEY), "left")
    unpivoted = test.selectExpr(*MODEL, "label", "score", dimensions_expr).fillna(
        {"level": UNKNOWN}
    )
    group_cols = [*MODEL, "dimension", "level"]
    return classification_metrics(
        with_threshold(
            roc.roc_steps(unpivoted, group_cols), _thresholds_from_scores(scores)
        ),
        group_cols,
    )


def _thresholds_from_scores(scores: DataFrame) -> DataFrame:
    return validation_thresholds(roc.roc_steps(scores.filter("split = 'val'"), CURVE))


def _image_hashes(images: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize each row's key, pixel hash and `extra_cols` in one scan of the pixels. Does not deduplicate."""
    return materialize(
        images.select(*IMAGE_KEY, pixel_sha1().alias("pixel_sha1"), *extra_cols)
    )


def _with_rates(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    sensitivity = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    return counts.selectExpr(
        *by,
        "threshold",
        "tn + fp + fn + tp AS n",
        "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
        f"{sensitivity} AS sensitivity",
        f"{specificity} AS specificity",
        f"({sensitivity} + {specificity}) / 2 AS balanced_accuracy",
        "roc_auc",
        "tn",
        "fp",
        "fn",
        "tp",
    )
