"""Streaming monitors for data drift, split leakage, label conflicts and outlier images."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from imagelens.functions.pixels import content_hash, is_readable, is_standard
from imagelens.operators import outliers
from imagelens.operators.drift import drift_aggregates
from imagelens.operators.feed import deduplicate_arrivals
from imagelens.operators.profile import (
    deduplicate_images,
    profile_standard_images,
    with_statistics,
)
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.sources.warehouse import Warehouse
from imagelens.spec import BRIGHTNESS_AND_CONTRAST
from imagelens.streaming.runner import (
    append_to_files,
    load_or_compute_snapshot,
    upsert_updates,
)


def track_weekly_drift(arrivals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain drift metrics per hospital and study week, with weeks starting on Monday.

    A study that arrives in a later week updates its original week and is counted in `n_late`. Studies with
    a null timestamp, or one later than their arrival time, are excluded.
    """
    profiled_df = with_statistics(
        arrivals.filter("study_time <= arrived_at")
    ).selectExpr(
        "arrival_id",
        "hospital_id",
        "date_sub(date(study_time), weekday(date(study_time))) AS week_start",
        "date(arrived_at) AS ingest_date",
        "label",
        "height",
        "width",
        "channels",
        "dtype",
        *BRIGHTNESS_AND_CONTRAST,
    )
    weekly_metrics_df = (
        deduplicate_arrivals(profiled_df)
        .groupBy("hospital_id", "week_start")
        .agg(
            expr("count(*) AS n_arrivals"),
            expr("count_if(ingest_date >= date_add(week_start, 7)) AS n_late"),
            *drift_aggregates(),
        )
    )
    return upsert_updates(
        weekly_metrics_df, warehouse, "weekly_drift", ["hospital_id", "week_start"]
    )


def alert_on_duplicates(
    arrivals: DataFrame, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert an alert for each incoming content hash that appears in multiple splits or has conflicting labels.

    The streaming state covers arrivals only. The collection is aggregated by content hash once, and each
    micro-batch looks up only the hashes it updated.
    """

    def hash_images(df: DataFrame, *key_columns: str) -> DataFrame:
        return df.filter(is_readable()).select(
            *key_columns, "split", "label", content_hash().alias("content_hash")
        )

    def aggregate_by_hash(df: DataFrame) -> DataFrame:
        summary_sql = """struct(count(*) AS n, collect_set(split) AS splits,
            bool_or(label <=> 0) AS normal, bool_or(label <=> 1) AS pneumonia)"""
        return df.groupBy("content_hash").agg(expr(f"{summary_sql} AS seen"))

    reference_df = load_or_compute_snapshot(
        warehouse.table("known_contents"),
        lambda: aggregate_by_hash(
            deduplicate_images(hash_images(images, "split_index"))
        ),
    )

    def build_alerts(updates_df: DataFrame) -> DataFrame:
        matched_df = lookup(
            reference_df,
            updates_df.select("content_hash"),
            ["content_hash"],
            "left_semi",
            wide=True,
        )
        combined_df = updates_df.join(
            matched_df.withColumnRenamed("seen", "held"), "content_hash", "left"
        ).selectExpr(
            "content_hash",
            "seen.n AS n_arrivals",
            "coalesce(held.n, 0) AS n_images",
            "sort_array(array_union(seen.splits, coalesce(held.splits, array()))) AS splits",
            "size(splits) > 1 AS split_leak",
            "((seen.normal OR held.normal) AND (seen.pneumonia OR held.pneumonia)) IS TRUE AS label_conflict",
        )
        return combined_df.filter("split_leak OR label_conflict").withColumn(
            "splits", array_join("splits", ",")
        )

    arrival_summary_df = aggregate_by_hash(
        deduplicate_arrivals(hash_images(arrivals, "arrival_id"))
    )
    return upsert_updates(
        arrival_summary_df,
        warehouse,
        "duplicate_alerts",
        ["content_hash"],
        build_alerts,
    )


def flag_unusual_arrivals(
    arrivals: DataFrame, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Flag standard-format arrivals that are outliers relative to the collection, appending one row per reason."""

    def compute_reference_scale() -> DataFrame:
        return outliers.robust_scale(
            materialize(
                profile_standard_images(images).select(*BRIGHTNESS_AND_CONTRAST)
            )
        )

    scale_df = load_or_compute_snapshot(
        warehouse.table("intensity_scale"), compute_reference_scale
    )
    profile_columns = ("hospital_id", *BRIGHTNESS_AND_CONTRAST)
    profiled_df = with_statistics(arrivals.filter(is_standard())).select(
        "arrival_id", *profile_columns
    )
    # Deduplicate after filtering so that the state store holds only the few outliers.
    outliers_df = deduplicate_arrivals(
        outliers.with_robust_z(profiled_df, scale_df).filter(outliers.is_unusual())
    )
    flags_df = outliers.flag_reasons(outliers_df).select(
        "arrival_id", "reason", *profile_columns, "robust_z"
    )
    return append_to_files(flags_df, warehouse, "unusual_arrivals")
