"""Model selection: fit on train, tune on leak-free val, and only then evaluate on test."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from imagelens.functions.pixels import pixel_sha1
from imagelens.modeling.features import select_splits
from imagelens.modeling.logistic import (
    LinearModel,
    fit_balanced,
    predict_probabilities,
    predict_probability,
)
from imagelens.operators import roc
from imagelens.operators.evaluation import (
    CONSTANT_SCENARIO,
    DEFAULT_THRESHOLD,
    classification_metrics,
    constant_baseline,
)
from imagelens.operators.leakage import drop_overlap
from imagelens.operators.profile import deduplicate_images
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.sources.tables import create_literal_df
from imagelens.spec import IMAGE_KEY

# Candidate values of C for the grid search. A smaller C means stronger regularisation.
C_GRID = (0.001, 0.01, 0.1, 1.0)

_SEARCH_SCHEMA = (
    "C double, val_auc double, selected boolean, threshold double, val_sensitivity double, "
    "val_specificity double, n_val_used bigint, n_val_dropped_dup bigint"
)


@dataclass(frozen=True)
class ModelSelection:
    """The selected model, its hyperparameters and the validation results used to select it."""

    model: LinearModel
    c: float
    threshold: float
    val_sensitivity: float
    val_specificity: float
    val_aucs: dict[float, float]
    n_val_used: int
    n_val_dropped: int


def select_model(
    examples: DataFrame, c_grid: Sequence[float] = C_GRID
) -> ModelSelection | None:
    """Select C by validation AUC, breaking ties by smallest C, then select the threshold by Youden's J.

    The best model is not refitted. Val images whose pixels also appear in train are excluded. Return None if
    train or the remaining val set is missing a class.
    """
    c_grid = sorted(c_grid)
    models = fit_balanced(select_splits(examples, "train"), "pixels", c_grid)
    if not models:
        return None
    hashed = examples.withColumn("pixel_sha1", pixel_sha1())
    scored = hashed.filter("split = 'val'").withColumn(
        "scores", predict_probabilities(models, "pixels")
    )
    val = materialize(
        deduplicate_images(scored).select("label", "scores", "pixel_sha1")
    )
    leak_free_val = drop_overlap(val, hashed.filter("split = 'train'"), "pixel_sha1")

    candidate_scores = leak_free_val.select(
        "label", posexplode("scores").alias("candidate", "score")
    )
    steps = materialize(roc.roc_steps(candidate_scores, ["candidate"]))
    results = sorted(
        roc.roc_auc(steps, ["candidate"])
        .join(roc.youden_threshold(steps, ["candidate"]), "candidate")
        .collect()
    )
    if not results:
        return None
    best = max(results, key=lambda result: result.roc_auc)
    n_used = best.n_negative + best.n_positive
    return ModelSelection(
        model=models[best.candidate],
        c=c_grid[best.candidate],
        threshold=best.threshold,
        val_sensitivity=best.sensitivity,
        val_specificity=best.specificity,
        val_aucs={c_grid[result.candidate]: result.roc_auc for result in results},
        n_val_used=n_used,
        n_val_dropped=val.count() - n_used,
    )


def grid_search_table(
    spark: SparkSession, selection: ModelSelection | None
) -> DataFrame:
    """Return the val AUC for each C. The selected row also has the threshold, sensitivity and specificity."""
    if selection is None:
        return create_literal_df(spark, [], _SEARCH_SCHEMA)
    selected = (
        True,
        selection.threshold,
        selection.val_sensitivity,
        selection.val_specificity,
    )
    unselected = (False, None, None, None)
    rows = [
        (
            c,
            auc,
            *(selected if c == selection.c else unselected),
            selection.n_val_used,
            selection.n_val_dropped,
        )
        for c, auc in selection.val_aucs.items()
    ]
    return create_literal_df(spark, rows, _SEARCH_SCHEMA)


def score_split(
    examples: DataFrame, model: LinearModel | None, split: str, *extra_cols: str
) -> DataFrame:
    """Return (split, split_index, label, score, `extra_cols`) per example in `split`; empty if `model` is None."""
    split_examples = examples.filter((col("split") == split) & lit(model is not None))
    scored = split_examples.withColumn(
        "score", predict_probability(model) if model else lit(None).cast("double")
    )
    return deduplicate_images(scored).select(*IMAGE_KEY, "label", "score", *extra_cols)


def score_held_out(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Score test and val with `score_split`, excluding val images whose pixels also appear in train."""
    test = score_split(examples, model, "test")
    if model is None:
        return test
    hashed = examples.withColumn("pixel_sha1", pixel_sha1())
    val = materialize(score_split(hashed, model, "val", "pixel_sha1"))
    leak_free_val = drop_overlap(val, hashed.filter("split = 'train'"), "pixel_sha1")
    return materialize(test.unionByName(leak_free_val.drop("pixel_sha1")))


def model_metrics(
    hyperparams: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute test metrics for the model and an always-pneumonia baseline, per `hyperparams` row (C, threshold)."""
    key = [*by, "split"]
    test = scores.filter("split = 'test'")
    test_metrics = classification_metrics(
        lookup(roc.roc_steps(test, key), hyperparams, by), key
    )
    baseline_metrics = constant_baseline(
        test.withColumn("split", lit(CONSTANT_SCENARIO)), key
    )
    metrics = test_metrics.unionByName(baseline_metrics).drop("threshold")
    stack_expr = f"stack(2, 'test', C, threshold, '{CONSTANT_SCENARIO}', NULL, {DEFAULT_THRESHOLD}D) AS (split, C, threshold)"
    return (
        hyperparams.selectExpr(*by, stack_expr)
        .join(metrics, key, "left")
        .fillna(0, ["n", "tn", "fp", "fn", "tp"])
    )
