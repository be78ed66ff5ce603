"""URL filtering with a small set of explicit allow/block rules, followed by a blocklist of any size."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

from imagelens.llm.bloom_cascade import (
    BloomCascade,
    build_cascade,
    estimate_cascade_bytes,
)
from imagelens.llm.models import broadcast_model
from imagelens.llm.text import ascii_lower
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize_parquet

# Hostname keywords that indicate adult content, gambling, drug spam, advertising or malware.
UNWANTED_HOST_WORDS = tuple(
    "ads adserver adult betting casino escort malware phishing pills poker porn spam viagra warez xxx".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`. `verdict` is allow or block."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first :// up to /, ? or #. Empty if the URL is null or lacks ://."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of the hosts in the `url` column that contain any of `keywords` as a whole word."""
    hosts_df = pages.select(
        _extract_domain(extract_host("url")).alias("entry")
    ).distinct()
    return hosts_df.filter(
        col("entry").rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords)) or '(?!)'})(?![a-z])"
        )
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    error_rate: float = 1 / 16,
    max_bytes: int = 128 << 20,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url), returning page_id, host, path, rule, verdict and listed_as.

    The longest matching rule takes precedence, with ties going to the first in `rules`. If no rule matches, a page
    is blocked if it matches the blocklist. Each `entry` in `blocklist` is a domain, which also matches subdomains,
    or a domain and path, which also matches subpaths. User info, ports and a trailing dot are ignored when matching
    entries. `listed_as` is the most specific matching entry, regardless of the rules. Null and empty entries match
    nothing. A null or malformed URL has an empty host and path, and is allowed. URLs are never truncated. Null ids
    are preserved, duplicate rows produce duplicate results, empty input produces empty output, and other columns
    are ignored.

    Membership is tested with a Bloom filter cascade built over every page's candidate keys, so it is exact and the
    pages are neither joined nor shuffled. Falls back to a join only if the cascade would exceed `max_bytes`.
    """
    parsed_df = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    entries_df = materialize_parquet(_normalise_blocklist(blocklist))
    max_depths = entries_df.select(
        F.max(size(split("domain", r"\."))), F.max(size(split("path", "/")))
    ).first()
    keyed_df = parsed_df.withColumn(
        "keys", _candidate_keys(*(depth or 1 for depth in max_depths))
    )

    page_keys_df = keyed_df.select(
        explode_outer("keys").alias("name"), lit(True).alias("present")
    )
    all_keys_df = page_keys_df.unionByName(
        entries_df.select(
            concat("domain", "path").alias("name"), lit(False).alias("present")
        )
    )
    membership_df = all_keys_df.dropna().groupBy(_hash_key(col("name")).alias("key"))
    membership_df = membership_df.agg(
        F.max("present").alias("present"), (~F.min("present")).alias("listed")
    )
    membership_df = materialize_parquet(membership_df.filter("present").drop("present"))
    listed_df, unlisted_df = (
        membership_df.filter(col("listed") == is_listed).select("key")
        for is_listed in (True, False)
    )
    if (
        estimate_cascade_bytes(listed_df.count(), unlisted_df.count(), error_rate)
        <= max_bytes
    ):
        matched_df = _match_by_cascade(
            keyed_df, build_cascade(listed_df, unlisted_df, error_rate)
        )
    else:
        matched_df = _match_by_join(keyed_df, listed_df)

    with_rule_df = matched_df.withColumn("ruling", _longest_matching_rule(rules))
    verdict = expr(
        "coalesce(ruling.verdict, if(listed_as IS NULL, 'allow', 'block')) AS verdict"
    )
    return with_rule_df.select(
        "page_id", "host", "path", "ruling.rule", verdict, "listed_as"
    )


def _extract_domain(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::\d*)?\z", "")


def _normalise_blocklist(blocklist: DataFrame) -> DataFrame:
    entry = trim("entry")
    url = when(entry.contains("://"), entry).otherwise(concat(lit("://"), entry))
    parsed_df = blocklist.select(
        _extract_domain(extract_host(url)).alias("domain"),
        rtrim(extract_path(url), lit("/")).alias("path"),
    )
    return parsed_df.filter("domain != ''")


def _candidate_keys(max_labels: int, max_segments: int) -> Column:
    """Generate a page's blocklist lookup keys, most specific first, up to the blocklist's maximum depths."""
    domain = _extract_domain(col("host"))
    path = col("path")

    def descending_depths(value: Column, separator: str, max_depth: int) -> Column:
        return sequence(least(size(split(value, separator)), lit(max_depth)), lit(1))

    def append_path_prefixes(domain_suffix: Column) -> Column:
        path_depths = descending_depths(path, "/", max_segments)
        return transform(
            path_depths,
            lambda depth: concat(domain_suffix, _substring_index(path, "/", depth)),
        )

    domain_suffixes = transform(
        descending_depths(domain, r"\.", max_labels),
        lambda depth: _substring_index(domain, ".", -depth),
    )
    return flatten(transform(domain_suffixes, append_path_prefixes))


def _substring_index(value: Column, separator: str, count: Column) -> Column:
    return call_function("substring_index", value, lit(separator), count)


def _hash_key(name: Column) -> Column:
    return unhex(substring(sha2(name, 256), 1, 32))


def _match_by_cascade(keyed_df: DataFrame, cascade: BloomCascade) -> DataFrame:
    broadcast_cascade = broadcast_model(keyed_df.sparkSession, cascade)

    def check_membership(hashes: pa.Array) -> pa.Array:
        offsets = pc.subtract(hashes.offsets, hashes.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, pa.array(broadcast_cascade.value.contains(hashes.flatten()))
        )

    # Spark fails if it duplicates a Python UDF call whose argument has a lambda. asNondeterministic() prevents that.
    membership_udf = arrow_udf(check_membership, "array<boolean>").asNondeterministic()
    match_position = array_position(membership_udf(transform("keys", _hash_key)), True)
    return keyed_df.withColumn("listed_as", get("keys", match_position.cast("int") - 1))


def _match_by_join(keyed_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    candidates_df = (
        keyed_df.select("keys")
        .distinct()
        .select("keys", posexplode("keys").alias("place", "name"))
    )
    matches_df = lookup(
        candidates_df.withColumn("key", _hash_key(col("name"))),
        listed_df,
        ["key"],
        "left_semi",
    )
    return lookup(
        keyed_df,
        matches_df.groupBy("keys").agg(min_by("name", "place").alias("listed_as")),
        ["keys"],
        "left",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    rule_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        rule_exprs.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
