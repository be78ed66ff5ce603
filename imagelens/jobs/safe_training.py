"""Retrain the baseline with safeguards against data leakage and shortcut learning.

Each patient and duplicate group stays within one split, and held-out hospitals form an external test set. Classes are
balanced and intensities normalized within each hospital, so the model cannot use the site as a shortcut.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from imagelens.functions.identity import image_id
from imagelens.functions.matrices import SCALED_PIXEL_FIELDS
from imagelens.modeling.features import (
    balancing_weights,
    labelled_examples,
    with_hospital_scale,
)
from imagelens.modeling.logistic import (
    BASELINE_C,
    fit_weighted,
    model_to_table,
    predict_probability,
)
from imagelens.operators import roc
from imagelens.operators.evaluation import DEFAULT_THRESHOLD, classification_metrics
from imagelens.operators.leakage import patient_grouped_splits
from imagelens.operators.profile import (
    deduplicate_pixel_rows,
    is_standard_profile,
    profile_images,
)
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.sources.tables import create_literal_df
from imagelens.sources.warehouse import Warehouse
from imagelens.spec import BRIGHTNESS_AND_CONTRAST, CLASS_NAMES, TOTAL

MODEL_TABLE = "safe_model"
SCORES_TABLE = "safe_scores"
METRICS_TABLE = "safe_metrics"

_SCORES_SCHEMA = "image_id string, hospital_id bigint, label int, new_split string, weight double, score double, threshold double"


def train_leakage_safe_model(
    images: DataFrame, hospitals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Re-split the data, fit on train, select the threshold on val, and evaluate on test and external.

    Stores the model, the metrics (pooled and by hospital) and the scores. Returns the scores: one row per
    labelled standard image from a known hospital, or no rows if the train split is missing a class.
    """
    spark = warehouse.spark
    is_usable = (
        is_standard_profile()
        & col("label").isin(*CLASS_NAMES)
        & col("hospital_id").isNotNull()
    )
    profile_cols = ("image_id", "hospital_id", "label", *BRIGHTNESS_AND_CONTRAST)
    split_cols = ("split", "patient_id", "pixel_sha1")
    profiles = materialize(
        profile_images(images).select(
            *profile_cols, *split_cols, is_usable.alias("usable")
        )
    )
    splits = patient_grouped_splits(profiles, hospitals).select("image_id", "new_split")
    usable_profiles = materialize(
        profiles.filter("usable").select(*profile_cols).join(splits, "image_id")
    )
    train_profiles = usable_profiles.filter("new_split = 'train'")
    weights = materialize(
        balancing_weights(train_profiles, ["hospital_id"]).select(
            "hospital_id", "label", "weight"
        )
    )

    def with_scaled_pixels(df: DataFrame) -> DataFrame:
        df = with_hospital_scale(
            df.select("image_id", "hospital_id", "label", "pixels"), train_profiles
        )
        return df.withColumn("scaled", struct(*SCALED_PIXEL_FIELDS))

    examples = labelled_examples(images).dropna(subset="hospital_id")
    # Most images are in the train split, so anti-join against the smaller set of held-out IDs.
    held_out_ids = usable_profiles.filter("new_split != 'train'").select("image_id")
    train_examples = lookup(
        deduplicate_pixel_rows(examples),
        held_out_ids,
        ["image_id"],
        "left_anti",
        wide=True,
    )
    models = fit_weighted(
        lookup(with_scaled_pixels(train_examples), weights, ["hospital_id", "label"]),
        "scaled",
        [BASELINE_C],
    )
    model = next(iter(models), None)
    if model:
        scored = with_scaled_pixels(
            examples.withColumn("image_id", image_id())
        ).withColumn("score", predict_probability(model, "scaled"))
        scores = _with_threshold(
            usable_profiles.join(
                scored.select("image_id", "score").distinct(), "image_id"
            ),
            weights,
        )
    else:
        scores = create_literal_df(spark, [], _SCORES_SCHEMA)
    warehouse.table(MODEL_TABLE).replace(model_to_table(spark, model))
    scores = warehouse.table(SCORES_TABLE).replace(scores)
    warehouse.table(METRICS_TABLE).replace(_compute_held_out_metrics(scores))
    return scores


def _with_threshold(scores: DataFrame, weights: DataFrame) -> DataFrame:
    scores = materialize(scores)
    group_cols = ["new_split"]
    best_point = roc.youden_threshold(
        roc.roc_steps(scores.filter("new_split = 'val'"), group_cols), group_cols
    ).first()
    return lookup(scores, weights, ["hospital_id", "label"], "left").select(
        "image_id",
        "hospital_id",
        "label",
        "new_split",
        expr("if(new_split = 'train', weight, NULL) AS weight"),
        "score",
        lit(best_point.threshold if best_point else DEFAULT_THRESHOLD).alias(
            "threshold"
        ),
    )


def _compute_held_out_metrics(scores: DataFrame) -> DataFrame:
    hospital = explode(array(col("hospital_id").cast("string"), lit(TOTAL)))
    test_scores = scores.filter("new_split IN ('test', 'external')").withColumn(
        "hospital", hospital
    )
    group_cols = ["new_split", "hospital"]
    return classification_metrics(
        roc.roc_steps(test_scores, [*group_cols, "threshold"]), group_cols
    )
