"""Train the baseline, store its artifacts, and re-evaluate the stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, when

from imagelens.modeling.features import labelled_examples
from imagelens.modeling.logistic import model_from_table, model_to_table
from imagelens.modeling.selection import (
    score_held_out,
    model_metrics,
    grid_search_table,
    select_model,
    score_split,
)
from imagelens.operators import evaluation, roc
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.warehouse import Warehouse

SEARCH_TABLE = "model_search"
MODEL_TABLE = "selected_model"
SCORES_TABLE = "scores"
COMPARISON_TABLE = "model_comparison"
METRICS_REPORT = "model_metrics"

MODEL_NAME = "baseline"

_MODEL_SCENARIO = "if(split = 'test', 'logistic regression (test)', 'logistic regression (val, for comparison)')"
_CONSTANT_SCENARIO = "always predict pneumonia (test)"


def store_selected_model(images: DataFrame, warehouse: Warehouse) -> None:
    """Select a model and store its scaling, coefficients and grid search results, including C and the threshold."""
    selection = select_model(labelled_examples(images))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SEARCH_TABLE).replace(
            grid_search_table(warehouse.spark, selection)
        ),
        lambda: warehouse.table(MODEL_TABLE).replace(
            model_to_table(warehouse.spark, selection and selection.model)
        ),
    )


def train_baseline(images: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Select and store a model, evaluate it once on test, then export and return the metrics."""
    store_selected_model(images, warehouse)
    scores = score_split(
        labelled_examples(images),
        model_from_table(warehouse.table(MODEL_TABLE).read()),
        "test",
    )
    metrics = materialize(
        model_metrics(
            get_selected_hyperparameters(warehouse.table(SEARCH_TABLE).read()),
            materialize(scores),
        )
    )
    export_metrics(metrics, warehouse)
    return metrics.orderBy("split")


def evaluate_stored_model(images: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score test and leakage-free val with the stored model, without refitting, and return the stored comparison.

    Scores are stored with the schema of the `scores` input table, so every evaluation query accepts them.
    """
    scores = score_held_out(
        labelled_examples(images), model_from_table(warehouse.table(MODEL_TABLE).read())
    )
    scores = warehouse.table(SCORES_TABLE).replace(
        scores.select(lit(MODEL_NAME).alias("model_name"), "*")
    )
    return store_evaluation(
        get_selected_hyperparameters(warehouse.table(SEARCH_TABLE).read()),
        scores,
        warehouse,
    )


def get_selected_hyperparameters(
    search_results: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the C and threshold selected by the grid search."""
    return search_results.filter("selected").select(*by, "C", "threshold")


def store_evaluation(
    hyperparams: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the ROC curve, operating point, test confusion matrix and model comparison tables.

    Returns the comparison of the model on test, the model on val, and an always-pneumonia baseline on test.
    """
    curve_keys = [*by, "split"]
    scenario_keys = [*by, "scenario", "C"]
    roc_points = materialize(
        lookup(roc.roc_steps(scores, curve_keys, with_corners=True), hyperparams, by)
    )
    test_metrics = evaluation.classification_metrics(
        roc_points.filter("split = 'test'"), curve_keys
    )
    metrics = evaluation.classification_metrics(
        roc_points.withColumn("scenario", expr(_MODEL_SCENARIO)), scenario_keys
    )
    test_scores = scores.filter("split = 'test'").selectExpr(
        "*", f"'{_CONSTANT_SCENARIO}' AS scenario", "double(NULL) AS C"
    )
    comparison = metrics.unionByName(
        evaluation.constant_baseline(test_scores, scenario_keys)
    )
    stored_comparison, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(COMPARISON_TABLE).replace(comparison),
        lambda: warehouse.table("confusion_matrix").replace(
            evaluation.confusion_matrix(test_metrics, curve_keys)
        ),
        lambda: warehouse.table("roc_curve").replace(
            roc.roc_curve(roc_points, curve_keys)
        ),
        lambda: warehouse.table("operating_point").replace(
            evaluation.operating_point(roc_points, curve_keys)
        ),
    )
    return stored_comparison


def export_metrics(
    metrics: DataFrame, warehouse: Warehouse, by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the metrics CSV, using four decimal places and empty fields for nulls, and read it back."""
    formatted_columns = {
        column: when(col(column).isNotNull(), format_string("%.4f", column))
        for column, data_type in metrics.dtypes
        if data_type == "double"
    }
    return warehouse.report(METRICS_REPORT).replace(
        metrics.orderBy(*by, "split").withColumns(formatted_columns)
    )
