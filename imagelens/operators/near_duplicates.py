"""Detect near-duplicate X-rays that exact hashes miss: re-encoded, shifted, cropped, resized or intensity-adjusted.

Two images match if the central window of either correlates almost perfectly with any window of the other.
Candidate pairs are generated from window sketches, and every match is verified against the pixels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from imagelens.functions.identity import image_id
from imagelens.functions.pixels import content_hash, is_readable
from imagelens.functions.windows import (
    PIXEL_COLUMNS,
    WINDOW_SIDE,
    iter_thumbnails,
    unit_windows,
)
from imagelens.operators.window_search import CELL_WINDOWS, candidate_buckets
from imagelens.plans.components import connected_components, build_star_forest
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize, materialize_parquet
from imagelens.plans.tiles import assign_tiles, map_tiles

MIN_CORRELATION = 0.998


def union_images_and_exports(images: DataFrame, exports: DataFrame) -> DataFrame:
    """Union the image collection with later exports, prefixing export IDs. Only exports have an `export_id`."""
    columns = ("split", "label", *PIXEL_COLUMNS)
    export_images = exports.select(
        concat(lit("export:"), "export_id").alias("image_id"), *columns, "export_id"
    )
    return images.select(image_id().alias("image_id"), *columns).unionByName(
        export_images, allowMissingColumns=True
    )


def near_duplicate_images(images: DataFrame, **options) -> DataFrame:
    """Return the members of each near-duplicate cluster, with the cluster's size and number of splits.

    Groups made up only of exact duplicates are excluded. `options` are passed to `cluster_images`.
    """
    members = materialize(cluster_images(images, **options).dropna(subset="root"))
    cluster_stats = members.groupBy("root").agg(
        expr("min(image_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("bigint(size(collect_set(split))) AS n_splits"),
    )
    return lookup(
        members.select("root", "image_id", "split", "label"), cluster_stats, ["root"]
    ).drop("root")


def screen_exports(images: DataFrame, **options) -> DataFrame:
    """Decide whether each export can be added to its split without introducing a duplicate X-ray.

    `images` is the output of `union_images_and_exports`. An export's cluster (`family`) contains its exact duplicates
    and all images transitively matched to them. Its `verdict` is the first of these that applies:

    - `unreadable`: the export cannot be read.
    - `leak`: the collection has a cluster member in another split.
    - `known`: the collection already has a cluster member.
    - `repeat`: another export in the cluster has a smaller `export_id`.
    - `admit`: none of the above.

    `copy_of` identifies the image that the export duplicates, and `label_conflict` indicates whether the cluster
    contains both labels. `options` are passed to `cluster_images`.
    """
    cluster_id = expr("coalesce(string(root), content_hash)")
    members = materialize(
        cluster_images(images, **options)
        .withColumn("family", cluster_id)
        .drop("root", "content_hash")
    )
    clusters = members.dropna(subset="family").groupBy("family")
    clusters = clusters.agg(
        # Nulls sort first, so collection images take precedence over exports.
        expr("min(struct(export_id, image_id)) AS first"),
        expr("min(split) FILTER (WHERE export_id IS NULL) AS first_split"),
        expr("max(split) FILTER (WHERE export_id IS NULL) AS last_split"),
        expr("bool_or(label <=> 0) AND bool_or(label <=> 1) AS label_conflict"),
    )
    verdict_expr = """CASE
        WHEN family IS NULL THEN 'unreadable'
        WHEN split != first_split OR split != last_split THEN 'leak'
        WHEN first.export_id IS NULL THEN 'known'
        WHEN first.export_id < export_id THEN 'repeat'
        ELSE 'admit' END AS verdict"""
    return lookup(
        members.dropna(subset="export_id"), clusters, ["family"], "left"
    ).selectExpr(
        "export_id",
        "split",
        "label",
        verdict_expr,
        "nullif(first.image_id, image_id) AS copy_of",
        "coalesce(label_conflict, false) AS label_conflict",
    )


def cluster_images(
    images: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    recall: float = 0.99,
    tile_rows: int = 256,
    cell_windows: int = CELL_WINDOWS,
) -> DataFrame:
    """Return one row per image, without pixels, with its `content_hash` (if readable) and cluster `root` (if matched).

    Unreadable images and those under 24 pixels on a side are never matched. There are no false positives. A pair
    exactly at `min_correlation` is found with probability of about `recall`, and more similar pairs almost always.
    Each task searches about `cell_windows` windows at a time and correlates about `tile_rows` x `tile_rows` images.
    """
    hashed = images.withColumn("content_hash", when(is_readable(), content_hash()))
    members = materialize(hashed.drop(*PIXEL_COLUMNS).distinct())
    eligible_images = images.filter(
        is_readable() & (least("height", "width") >= WINDOW_SIDE)
    )
    # Exact duplicates share one node. Checkpoint to keep the generated node IDs stable.
    contents = eligible_images.select(
        content_hash().alias("content_hash"), *PIXEL_COLUMNS
    ).distinct()
    contents = materialize(contents.withColumn("node", monotonically_increasing_id()))
    buckets = materialize_parquet(
        candidate_buckets(contents, min_correlation, recall, cell_windows)
    )
    roots = _cluster_contents(
        contents.drop("content_hash"), buckets, min_correlation, tile_rows
    )

    matched_nodes = roots.selectExpr(
        "explode(array(node, root)) AS node", "root"
    ).distinct()
    clusters = lookup(
        contents.select("content_hash", "node"), matched_nodes, ["node"]
    ).drop("node")
    return lookup(members, clusters, ["content_hash"], "left")


def _cluster_contents(
    contents: DataFrame, buckets: DataFrame, min_correlation: float, tile_rows: int
) -> DataFrame:
    """Compute the connected components of the graph of verified matches.

    Central windows are indexed as bucket entries, and all windows probe the buckets. The first pass compares each
    probe only with its bucket's leader, which merges large duplicate clusters in linear time. The second pass
    compares only those pairs in a bucket that are not already both in the leader's component.
    """
    entries = buckets.filter("NOT is_probe").drop("is_probe")
    leaders = entries.groupBy("bucket").agg(
        expr("min(node) AS leader"), expr("count(*) > 1 AS shared")
    )
    leaders = materialize(leaders)
    probes = lookup(buckets.filter("is_probe").drop("is_probe"), leaders, ["bucket"])
    probes = materialize_parquet(probes.filter("shared OR node != leader"))

    def find_verified_edges(df: DataFrame) -> DataFrame:
        tiles = materialize(assign_tiles(materialize(df), "node", tile_rows))
        tile_contents = lookup(
            contents, tiles.select("node").distinct(), ["node"], "left_semi", wide=True
        )
        return map_tiles(
            lookup(tiles, tile_contents, ["node"]),
            lambda batch: _verify_candidates(batch, min_correlation),
            "node bigint, root bigint",
        )

    leader_pairs_expr = "stack(2, leader, node, true, leader, leader, false) AS (bucket, node, is_probe)"
    leader_edges = find_verified_edges(
        probes.filter("node != leader").selectExpr(leader_pairs_expr).distinct()
    )
    roots = connected_components(leader_edges, "node", "root")

    non_leaders = lookup(entries, leaders.filter("shared"), ["bucket"]).filter(
        "node != leader"
    )
    candidates = probes.filter("shared").withColumn("is_probe", lit(True))
    candidates = lookup(
        candidates.unionByName(non_leaders.withColumn("is_probe", lit(False))),
        roots,
        ["node"],
        "left",
    )
    candidates = lookup(
        candidates, roots.toDF("leader", "leader_root"), ["leader"], "left"
    )
    component_exprs = (
        "coalesce(root, node) AS own",
        "own = coalesce(leader_root, leader) AS with_leader",
    )
    candidates = candidates.selectExpr("bucket", "node", "is_probe", *component_exprs)
    # Split each bucket in two: one for probes outside the leader's component and one for probes inside it.
    sub_buckets = "CASE WHEN is_probe THEN array(with_leader) WHEN with_leader THEN array(false) ELSE array(false, true) END"
    candidates = candidates.withColumn("half", explode(expr(sub_buckets))).withColumn(
        "bucket", xxhash64("bucket", "half")
    )
    candidates = materialize(candidates)
    is_unresolved = expr(
        "min(is_probe) != max(is_probe) AND min(own) != max(own) AS open"
    )
    remaining = lookup(
        candidates,
        candidates.groupBy("bucket").agg(is_unresolved).filter("open"),
        ["bucket"],
        "left_semi",
    )
    return connected_components(
        roots.union(find_verified_edges(remaining)), "node", "root"
    )


def _verify_candidates(
    tiles: pa.RecordBatch, min_correlation: float
) -> Iterator[pa.RecordBatch]:
    """Correlate each tile's entries with its probes and yield a spanning forest of the matches."""
    nodes = tiles["node"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    windows = map(unit_windows, iter_thumbnails(tiles))
    forests = []
    for start, size in zip(
        *np.unique(tiles["tile"], return_index=True, return_counts=True)[1:],
        strict=True
    ):
        n_entries = size - is_probe[start : start + size].sum()
        central_windows = np.array(
            [next(windows)[0].copy() for _ in range(n_entries)]
        ).reshape(n_entries, WINDOW_SIDE**2)
        max_corrs = [
            (central_windows @ next(windows).T).max(axis=1)
            for _ in range(size - n_entries)
        ]
        probe_idx, entry_idx = np.nonzero(
            np.reshape(max_corrs, (size - n_entries, n_entries)) >= min_correlation
        )
        forests.append(
            build_star_forest(
                nodes[start + n_entries + probe_idx], nodes[start + entry_idx]
            )
        )
    yield pa.concat_batches(forests)
