"""Per-image metadata table. All audits and reports read this table instead of the raw pixels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from imagelens.functions.identity import image_id, label_name
from imagelens.functions.intensity import intensity_levels, intensity_moments
from imagelens.functions.pixels import has_standard_format, is_standard, pixel_sha1
from imagelens.plans.joins import deduplicate_by_key
from imagelens.plans.ordering import with_rank
from imagelens.spec import IMAGE_KEY, STATISTIC_COLUMNS

METADATA_COLUMNS = (
    "image_id",
    "split",
    "split_index",
    "label",
    "label_name",
    "width",
    "height",
    "channels",
    "dtype",
    *STATISTIC_COLUMNS,
    "pixel_sha1",
    "source_file",
)

# Columns guaranteed to be available to every consumer of the metadata.
REQUIRED_COLUMNS = (
    "image_id",
    "split",
    "label",
    "width",
    "height",
    "mean_intensity",
    "std_intensity",
    "min_intensity",
    "max_intensity",
)


def with_statistics(df: DataFrame) -> DataFrame:
    """Add pixel statistics to a DataFrame with pixel data. The statistics are null for unreadable images."""
    stats_df = df.withColumns(
        {"_moments": intensity_moments(), "_levels": intensity_levels()}
    )
    return stats_df.selectExpr(
        "* EXCEPT (_moments, _levels)",
        "_moments.mean AS mean_intensity",
        "_moments.sd AS std_intensity",
        f"{_truncate_to_bigint('_levels.min')} AS min_intensity",
        f"{_truncate_to_bigint('_levels.max')} AS max_intensity",
        "_levels.median AS median_intensity",
        "_levels.black AS frac_black",
        "_levels.white AS frac_white",
    )


def deduplicate_images(df: DataFrame) -> DataFrame:
    """Deduplicate rows by image key and add the `image_id` column."""
    return df.dropDuplicates(list(IMAGE_KEY)).withColumn("image_id", image_id())


def deduplicate_pixel_rows(images: DataFrame) -> DataFrame:
    """Like `deduplicate_images`, but avoids a full shuffle where possible, for rows that contain pixel data."""
    return deduplicate_by_key(images, IMAGE_KEY).withColumn("image_id", image_id())


def profile_images(images: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Return one row per image with the metadata columns and all input columns except `pixels`.

    Pixels are reduced to statistics and a hash before deduplication, so only narrow rows are shuffled.
    Setting `may_repeat=False` skips deduplication and its shuffle. Unused columns are never computed.
    """
    profiled = (
        with_statistics(images).withColumn("pixel_sha1", pixel_sha1()).drop("pixels")
    )
    with_ids = (
        deduplicate_images(profiled)
        if may_repeat
        else profiled.withColumn("image_id", image_id())
    )
    return with_ids.withColumn("label_name", label_name())


def profile_standard_images(images: DataFrame) -> DataFrame:
    """Profile standard images only. Other images are filtered out before their pixels are sent to Python."""
    return profile_images(images.filter(is_standard()))


def is_standard_profile() -> Column:
    """Return a predicate that matches the metadata rows of standard images."""
    return has_standard_format() & col("mean_intensity").isNotNull()


def metadata_listing(metadata: DataFrame) -> DataFrame:
    """Return the required columns with a 1-based `position`, assigned in order of split and index."""
    ranked = with_rank(
        metadata.select(*REQUIRED_COLUMNS, "split_index"), [], IMAGE_KEY, "position"
    )
    return ranked.select("position", *REQUIRED_COLUMNS)


def intensity_long(
    metadata: DataFrame, id_cols: Sequence[str], statistics: Sequence[str]
) -> DataFrame:
    """Unpivot `statistics` into (`id_cols`, statistic, value) rows, dropping null values."""
    value_cols = [
        col(statistic).cast("double").alias(statistic) for statistic in statistics
    ]
    return metadata.unpivot(list(id_cols), value_cols, "statistic", "value").filter(
        "value IS NOT NULL"
    )


def _truncate_to_bigint(expr: str) -> str:
    """Build SQL that truncates a double toward zero, clamping it to the bigint range."""
    return (
        f"bigint(if(abs({expr}) >= power(2, 63), sign({expr}) * power(2, 63), {expr}))"
    )
