"""Schemas and helpers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from imagelens.llm.text import use_small_batches
from imagelens.plans.joins import deduplicate_by_key
from imagelens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its `SCHEMAS` columns and any extras. Reading `documents` also calls `use_small_batches`."""
    if name == "documents":
        use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and keep one row per `doc_id`, for operators that select IDs and then join back to the rows."""
    return deduplicate_by_key(docs.filter("doc_id IS NOT NULL"), ["doc_id"])
