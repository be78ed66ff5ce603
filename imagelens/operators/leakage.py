"""Detect leakage between splits from duplicate images and shared patients, and build leak-free splits."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, expr, lit, when

from imagelens.plans.components import connected_components
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.spec import MODEL_SPLITS

# Target fraction of leakage groups assigned to each new split.
SPLIT_SHARES = MappingProxyType({"train": 0.80, "val": 0.09, "test": 0.11})


def drop_overlap(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Drop rows whose `column` value also occurs in `reference`. Nulls never match."""
    return lookup(df, _overlapping_values(df, reference, column), [column], "left_anti")


def flag_overlap(
    df: DataFrame, reference: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's `column` value also occurs in `reference`."""
    overlap = _overlapping_values(df, reference, column).withColumn(flag_col, lit(True))
    return lookup(df, overlap, [column], "left").fillna({flag_col: False})


def drop_leaked(metadata: DataFrame) -> DataFrame:
    """Drop validation images that duplicate a train image, and add the retained and dropped counts to every row."""
    images = materialize(metadata.select("image_id", "split", "label", "pixel_sha1"))
    val = images.filter("split = 'val'")
    train = images.filter("split = 'train'")
    flagged = flag_overlap(val, train, "pixel_sha1", "leaked")
    counts = flagged.selectExpr(
        "count_if(NOT leaked) AS n_val_used", "count_if(leaked) AS n_val_dropped_dup"
    )
    filtered_images = images.filter("split != 'val'").unionByName(
        flagged.filter("NOT leaked").drop("leaked")
    )
    return lookup(filtered_images, counts, [])


def patient_leakage(metadata: DataFrame) -> DataFrame:
    """Return patients with images in more than one split."""
    patients = (
        metadata.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            expr("sort_array(collect_set(split)) AS splits"),
            expr("count(*) AS n_images"),
            *(
                expr(f"count_if(split = '{split}') AS n_{split}")
                for split in MODEL_SPLITS
            ),
        )
    )
    return patients.filter("size(splits) > 1").withColumns(
        {
            "splits": array_join("splits", ","),
            "train_to_test": expr("n_train > 0 AND n_test > 0"),
        }
    )


def leakage_groups(metadata: DataFrame) -> DataFrame:
    """Assign each image to a group of images connected transitively by shared patients or identical pixels."""
    components = _with_component(metadata, [])
    groups = components.groupBy("component").agg(
        expr("min(image_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("bigint(size(collect_set(split))) AS n_splits"),
    )
    return lookup(components, groups, ["component"]).drop("component")


def patient_grouped_splits(
    metadata: DataFrame,
    hospitals: DataFrame,
    weights: Mapping[str, float] = SPLIT_SHARES,
) -> DataFrame:
    """Reassign splits, keeping each leakage group together. Groups that include a held-out hospital are external.

    Other groups are assigned by a hash of their ID, so assignments stay stable when unrelated images are added.
    """
    holdout_flags = hospitals.select("hospital_id", "held_out")
    components = lookup(
        _with_component(metadata, ["hospital_id"]),
        holdout_flags,
        ["hospital_id"],
        "left",
    )
    groups = components.groupBy("component").agg(
        expr("min(image_id) AS group_id"),
        expr("coalesce(bool_or(held_out), false) AS held_out"),
    )
    hash_fraction = expr("shiftrightunsigned(xxhash64(group_id), 11) / power(2, 53)")
    new_split = when(col("held_out"), "external")
    cumulative_share = 0.0
    *leading_splits, last_split = weights
    for split in leading_splits:
        cumulative_share += weights[split] / sum(weights.values())
        new_split = new_split.when(hash_fraction < cumulative_share, split)
    return lookup(components.drop("held_out"), groups, ["component"]).select(
        "image_id",
        col("split").alias("old_split"),
        "group_id",
        "held_out",
        new_split.otherwise(last_split).alias("new_split"),
    )


def _overlapping_values(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Return the non-null `column` values present in both inputs. The result is usually small even for large inputs."""
    combined = df.selectExpr(column, "true AS own").unionByName(
        reference.selectExpr(column, "false AS own")
    )
    overlap_flags = (
        combined.dropna().groupBy(column).agg(expr("min(own) != max(own) AS shared"))
    )
    return overlap_flags.filter("shared").select(column)


def _with_component(metadata: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return (image_id, split, `extra_cols`, component), where `component` identifies the image's leakage group.

    Graph nodes are patients rather than images. Patients who share a pixel hash are connected to the lowest
    patient ID among them, so edges come only from duplicates, with at most one edge per duplicate image.
    """
    images = materialize(
        metadata.select("image_id", "split", *extra_cols, "patient_id", "pixel_sha1")
    )
    hash_groups = images.groupBy("pixel_sha1").agg(
        expr("min(patient_id) AS anchor"), expr("count(*) AS n")
    )
    anchors = hash_groups.filter("n > 1 AND anchor IS NOT NULL").drop("n")
    image_nodes = lookup(images, anchors, ["pixel_sha1"], "left").withColumn(
        "node", coalesce("anchor", "patient_id")
    )
    roots = connected_components(
        image_nodes.filter("patient_id != anchor"), "patient_id", "anchor"
    )
    # Images with no associated patient are grouped by pixel hash alone.
    component_expr = "coalesce(string(root), string(node), pixel_sha1) AS component"
    return lookup(image_nodes, roots, ["node"], "left").selectExpr(
        "image_id", "split", *extra_cols, component_expr
    )
