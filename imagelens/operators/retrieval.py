"""Pixel data lookups for metadata rows and image requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from imagelens.functions.identity import parse_image_id
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.spec import FORMAT_COLUMNS, IMAGE_KEY

# Maximum number of indices pushed down as a scan filter, which lets Parquet skip non-matching pages.
_MAX_PUSHDOWN_INDICES = 64


def fetch_images(
    images: DataFrame,
    requested: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the key and `columns` of images matching `requested` on `by`, split and index, deduplicated by key."""
    join_keys = [*by, *IMAGE_KEY]
    keys_df = materialize(requested.select(*join_keys).dropna().distinct())
    indices = [row.split_index for row in keys_df.take(_MAX_PUSHDOWN_INDICES + 1)]
    if len(indices) <= _MAX_PUSHDOWN_INDICES:
        images = images.filter(col("split_index").isin(indices))
    return lookup(
        images.select(*join_keys, *columns), keys_df, join_keys, "left_semi", wide=True
    ).dropDuplicates(join_keys)


def with_pixels(
    metadata: DataFrame, images: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `pixels` to metadata rows."""
    metadata = materialize(metadata)
    pixels = fetch_images(images, metadata, ["pixels"], by)
    return metadata.join(pixels, [*by, *IMAGE_KEY]).select(*metadata.columns, "pixels")


def lookup_pixels(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Look up requests by `image_id`, or by split and index if it is null. Status is found, not_found or malformed."""
    fallback_key = when(
        expr("split IS NOT NULL AND split_index IS NOT NULL"), struct(*IMAGE_KEY)
    )
    lookup_key = when(col("image_id").isNull(), fallback_key).otherwise(
        parse_image_id("image_id")
    )
    request_keys = requests.select("request_id", lookup_key.alias("target")).select(
        "request_id", "target.*"
    )
    columns = ["label", *FORMAT_COLUMNS, "pixels"]
    matched = fetch_images(images, request_keys, columns).withColumn("found", lit(True))
    return lookup(request_keys, matched, IMAGE_KEY, "left").selectExpr(
        "request_id",
        "CASE WHEN split IS NULL THEN 'malformed' WHEN found THEN 'found' ELSE 'not_found' END AS status",
        *IMAGE_KEY,
        *columns,
    )
