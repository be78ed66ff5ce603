"""Predefined queries, each applying one operator with its production settings to a full table in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad

from imagelens.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    quality_model,
    quality_rules,
    url_filter,
    warc,
)
from imagelens.llm.documents import read_text_table
from imagelens.llm.licenses import scan_licenses
from imagelens.llm.simhash import find_near_duplicate_groups
from imagelens.llm.training import is_held_out
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)

# Independent DuckDB SQL reference implementations of two queries, used by tests to check the Spark results.
URL_VERDICTS_SQL = rf"""
WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(string_split(host, '@')[-1], '\.?(:[0-9]*)?$', '') AS domain
    FROM pages
), blocklist AS (
    SELECT DISTINCT domain AS entry FROM located
    WHERE list_has_any(regexp_split_to_array(domain, '[^a-z]+'), {list(url_filter.UNWANTED_HOST_WORDS)})
), rules (verdict, site, prefix) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}
), matched AS (
    SELECT *,
        (SELECT max_by([site || prefix, verdict], length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS ruling,
        (SELECT max_by(entry, length(entry)) FROM blocklist WHERE ends_with('.' || domain, '.' || entry)) AS listed_as
    FROM located
)
SELECT page_id, host, path, ruling[1] AS rule,
    coalesce(ruling[2], if(listed_as IS NULL, 'allow', 'block')) AS verdict, listed_as
FROM matched
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM compared
"""


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels (doc_id, label), excluding the held-out fold."""
    labels = read_text_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label"))


def train_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification model on the documents in `data_dir`, excluding the held-out fold."""
    return language.fit_language_model(
        read_text_table(spark, data_dir, "documents").filter(~is_held_out())
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_model.QualityModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the held-out fold."""
    docs = read_text_table(spark, data_dir, "documents")
    return quality_model.fit_quality_model(docs, load_training_labels(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_text_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the evidence for its best match."""
    docs, benchmark = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_text_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with explicit article markup."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts_df = main_text.extract_main_text(pages, main_text.fit_token_weights(pages))
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a keyword-based host blocklist."""
    pages = read_text_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.build_keyword_blocklist(pages), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(
        read_text_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).drop("pieces")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out fold."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    predictions_df = language.identify_languages(
        docs, train_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the held-out fold."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = quality_model.score_quality(docs, train_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to shared scratch storage and read them back. Duplicate payloads become revisits."""
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = warc.build_page_chunks(read_text_table(spark, data_dir, "pages"), now)
    records_df = warc.parse_page_records(
        warc.read_warc(warc.write_warc(chunks, new_scratch_path(spark, "warc")))
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and verdict, using positively labelled ones as the trusted set."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_ids_df = (
        load_training_labels(spark, data_dir)
        .filter("label = 1")
        .select("doc_id")
        .distinct()
    )
    trusted_docs = lookup(docs, positive_ids_df, ["doc_id"], "left_semi", wide=True)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(trusted_docs, docs)
    )
