"""Score streaming arrivals with the baseline model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from imagelens.functions.pixels import is_standard
from imagelens.modeling.logistic import (
    fit_baseline,
    model_from_table,
    model_to_table,
    predict_probability,
)
from imagelens.operators.feed import deduplicate_arrivals
from imagelens.sources.warehouse import Warehouse
from imagelens.spec import STANDARD_PIXELS
from imagelens.streaming.runner import append_to_files, load_or_compute_snapshot


def score_arrivals(
    arrivals: DataFrame, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append each arrival's predicted pneumonia probability to `arrival_scores` (null for non-standard images).

    The first run fits the model on `images` and persists it; later runs reuse that model.
    """
    spark = warehouse.spark
    model = model_from_table(
        load_or_compute_snapshot(
            warehouse.table("scoring_model"),
            lambda: model_to_table(spark, fit_baseline(images)),
        )
    )
    # Spark evaluates a Python UDF on every row, even inside `when`, so replace non-standard images with a blank one.
    pixels = when(is_standard(), col("pixels")).otherwise(lit(bytes(STANDARD_PIXELS)))
    inputs = arrivals.select(
        "arrival_id",
        "hospital_id",
        is_standard().alias("scorable"),
        pixels.alias("pixels"),
    )
    score = (
        when(col("scorable"), predict_probability(model))
        if model
        else lit(None).cast("double")
    )
    scored = deduplicate_arrivals(inputs.withColumn("score", score).drop("pixels"))
    return append_to_files(scored, warehouse, "arrival_scores")
