"""Tests that quality metrics match a reference implementation and the likelihood ratio separates junk from prose."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from imagelens.llm import queries
from imagelens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, read_rows


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\r\n"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    unique_words = [f"w{i}" for i in range(45)]
    at_limit = " ".join(unique_words + unique_words[:5])
    above_limit = " ".join(unique_words[:-1] + unique_words[:5])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        at_limit,
        above_limit,
        "a " * 5,
        "a " * 6,
        f"{prose(0, 60_000)}\n" * 2,
    ]
    rows = sorted(
        apply_quality_rules(
            add_conflicting_columns(make_documents_df(spark, texts)),
            [0.0],
            min_log_ratio=0,
        ).collect()
    )
    assert [row[1:7] for row in rows] == list(map(measures, texts))
    assert all(
        row.kept is not row.base_failed
        and (row.log_ratio is None) == (row.n_words == 0)
        for row in rows
    )
    assert [row.kept for row in rows[-5:-3]] == [True, False]


def test_log_ratio_rejects_junk_that_passes_base_rules_at_any_length(spark):
    raw = make_documents_df(
        spark,
        [
            *(prose(seed, 400) for seed in range(300)),
            *(junk(seed, 400) for seed in range(60)),
            None,
        ],
    )
    ratios = fit_log_ratios(raw.filter("doc_id < 150"), raw)
    texts = [
        prose(900, 300),
        prose(901, 9000),
        junk(900, 9000),
        *(junk(seed, 300) for seed in (900, 901, 902)),
    ]
    rows = sorted(
        apply_quality_rules(make_documents_df(spark, texts), ratios).collect()
    )
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] * 2 + [
        (False, False)
    ] * 4
    assert rows[2].log_ratio == pytest.approx(rows[3].log_ratio, abs=0.1)


def test_fitting_and_scoring_use_the_same_ngrams(spark):
    docs = make_documents_df(spark, ["alpha beta gamma", "one two three"])
    ratios = fit_log_ratios(docs.limit(1), docs, buckets=4096, prior_share=0)
    *_, non_target_ratio, target_ratio = sorted(set(ratios))
    # Three unigrams, two bigrams and three suffixes.
    assert ratios.count(target_ratio) == 8
    assert [
        row.log_ratio for row in apply_quality_rules(docs, ratios).collect()
    ] == pytest.approx([target_ratio, non_target_ratio])


def test_empty_target_or_corpus_does_not_penalize_documents(spark):
    docs = table(spark, "documents", [(None, junk(0))] * 2)
    assert (
        set(fit_log_ratios(docs.limit(0), docs, 64))
        == set(fit_log_ratios(docs.limit(0), docs.limit(0), 64))
        == {0}
    )
    assert (
        apply_quality_rules(docs, [0.0]).select("doc_id", "kept").collect()
        == [(None, True)] * 2
    )
    assert apply_quality_rules(docs.limit(0), [0.0]).collect() == []


def test_sample_verdicts_match_labels_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    verdicts = queries.quality_rule_verdicts(spark, sample_dir)
    rows = {row.doc_id: row for row in verdicts.collect()}
    docs = read_rows(sample_dir, "documents")
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        row["doc_id"]: measures(row["text"]) for row in docs
    }
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for quality, row in labelled_rows if not quality]) < 0.05
    assert not re.search("Python|Arrow|Exchange", get_query_plan(verdicts))
