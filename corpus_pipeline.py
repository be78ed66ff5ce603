"""Build a training mix: language and quality filtering, near-deduplication, decontamination and source mixing.

Every stage takes a session, the output of the previous stage, and the data directory containing the benchmark and
the classifiers' training data. All stages but the last only filter rows and preserve the input schema. Null or empty
texts are dropped in the first stage, null ids in the third, and rows are deduplicated by id from that stage on.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from imagelens.llm.decontamination import drop_contaminated
from imagelens.llm.documents import read_text_table
from imagelens.llm.language import filter_by_language
from imagelens.llm.mixing import mix_sources
from imagelens.llm.quality_model import filter_by_quality
from imagelens.llm.queries import (
    SOURCE_WEIGHTS,
    train_language_model,
    train_quality_model,
)
from imagelens.llm.simhash import drop_near_duplicates
from imagelens.plans.lineage import materialize_parquet


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are in one of the labelled languages with a probability of at least 0.5.

    Texts that are null, empty or contain no letters are dropped. The filter depends only on the full text, so
    duplicate rows get the same result and nulls in other columns have no effect.
    """
    return filter_by_language(docs, train_language_model(spark, sf_dir))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.7.

    The filter depends only on the full text, so duplicate rows get the same result and nulls in other columns have
    no effect. Null text is scored as an empty string.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates based on the full text, keeping the smallest id in each group.

    Null and empty texts form one group. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null and empty texts are kept, and an empty benchmark matches nothing. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled copy of a document or document chunk.

    Null is treated as a separate source, and ties favour the earlier source. Rows with a null id or no words are
    dropped, and the rest are deduplicated by id. Columns named `first_word`, `copy` or `taken` are overwritten.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", language_stage),
    ("quality_classifier", quality_stage),
    ("simhash_near_dedup", near_duplicate_stage),
    ("benchmark_decontamination", decontamination_stage),
    ("source_mixing", mixing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
