"""Rule-based licence detection using only built-in Spark functions.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code
Files" (2010): each text is converted to a sequence of sentence IDs, and rules match contiguous subsequences.
"""

import functools
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from imagelens.llm.license_rules import (
    CATEGORIES,
    CUE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

_UNKNOWN = "other"

# Notices are often hard-wrapped, so a newline only ends a sentence before a blank line or a word that starts a notice.
_SENTENCE_END_PATTERN = (
    r"[.!?](?=[\s\"']|$)|:(?<=(?:conditions|met):)"
    r"|\n(?=[^\w\n]{0,16}(?:\n|Licen[sc]e(?:d|:)|Released|Copyright|SPDX|This |All rights))"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared in each row's full `text`. Return only `doc_id` and the following columns.

    - `licenses`: the distinct licences detected, in order of appearance.
    - `license` and `category`: the most restrictive licence, with ties broken by rule order. A standalone "all
      rights reserved" applies only if no licence is granted. Both are null if nothing is detected.
    - `sentence_ids`: the IDs of recognised sentences in order, including those that do not complete a rule.

    Null or empty text has no matches. Null IDs are preserved, rows are not deduplicated, and empty input returns an
    empty DataFrame.
    """
    text = coalesce("text", lit(""))
    text_df = docs.select("doc_id", text.alias("text"), lower(text).alias("lowered"))
    sentence_ids = when(
        _has_cue(col("lowered"), keywords),
        _classify_sentences(col("text"), sentence_patterns, keywords),
    )
    classified_df = text_df.select(
        "doc_id",
        coalesce(sentence_ids, array().cast("array<string>")).alias("identifiers"),
    )

    sequence = concat(lit("<"), concat_ws("><", "identifiers"), lit(">"))
    for rule in rules:
        sequence = regexp_replace(
            sequence, _sequence_pattern(rule.sequence), f"[{rule.license}]"
        )
    detected_licenses = array_distinct(
        regexp_extract_all(sequence, lit(r"\[([^\]]+)\]"))
    )
    matched_df = classified_df.select(
        "doc_id",
        when(size("identifiers") > 0, detected_licenses)
        .otherwise(col("identifiers"))
        .alias("licenses"),
        array_remove("identifiers", _UNKNOWN).alias("sentence_ids"),
    )

    rules_by_priority = sorted(rules, key=lambda rule: CATEGORIES.index(rule.category))
    categories = {rule.license: rule.category for rule in rules_by_priority}
    most_restrictive = get(array_intersect(lit(list(categories)), "licenses"), 0)
    category = try_element_at(
        map_from_arrays(lit(list(categories)), lit(list(categories.values()))),
        "license",
    )
    result_df = matched_df.withColumn("license", most_restrictive).withColumn(
        "category", category
    )
    return result_df.select("doc_id", "license", "category", "licenses", "sentence_ids")


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Split `text` into sentences and return the ID of each, skipping list markers such as "2." or "(b)"."""

    def normalize(sentence: Column) -> Column:
        cleaned = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
        return replace(cleaned, lit("licence"), lit("license"))

    def classify(sentence: Column) -> Column:
        case_expr = when(~_has_cue(sentence, keywords), _UNKNOWN)
        for sentence_id, pattern in sentence_patterns.items():
            case_expr = case_expr.when(
                sentence.rlike(rf"\b(?:{pattern})\b"), sentence_id
            )
        return case_expr.otherwise(_UNKNOWN)

    sentences = transform(split(text, _SENTENCE_END_PATTERN), normalize)
    return transform(
        F.filter(sentences, lambda sentence: length(sentence) > 2), classify
    )


def _has_cue(lowercase_text: Column, keywords: Sequence[str]) -> Column:
    return functools.reduce(
        operator.or_, (lowercase_text.contains(keyword) for keyword in keywords)
    )


def _sequence_pattern(sequence: str) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in sequence.split()
    )
