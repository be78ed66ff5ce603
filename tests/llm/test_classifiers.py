"""Test that the language and quality classifiers are accurate on held-out data."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from imagelens.llm import language, quality_model, queries
from imagelens.llm.documents import read_text_table
from imagelens.llm.training import is_held_out, softmax
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    junk,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import get_query_plan, read_rows


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (seed, prose(seed, 60, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 40)
    ]
    rows += [
        (200, None, "dd"),
        (201, prose(0), None),
        (None, prose(1), "ee"),
        (202, "", "aa"),
        rows[0],
    ]
    return language.fit_language_model(
        add_conflicting_columns(table(spark, "documents", rows))
    )


@pytest.fixture(scope="module")
def quality(spark):
    docs = make_documents_df(
        spark, [*map(prose, range(100)), *map(junk, range(60)), None, ""]
    )
    labels = docs.selectExpr(
        "doc_id", "if(doc_id = 0, 7, if(doc_id > 1, int(doc_id < 100), NULL)) AS label"
    )
    return quality_model.fit_quality_model(
        add_conflicting_columns(docs), labels, steps=4000
    )


@pytest.fixture(scope="module")
def tampered_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Copy the sample data with wrong languages and labels in the held-out fold and all sources masked."""
    data_dir = tmp_path_factory.mktemp("tampered")
    docs, labels = (
        read_text_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    overrides = {
        "lang": when(is_held_out(), "xx").otherwise(col("lang")),
        "source": lit("none"),
    }
    docs.withColumns(overrides).write.parquet(f"{data_dir}/documents.parquet")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_language_id_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tampered_dir
):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = queries.language_id(spark, sample_dir)
    rows = sorted(predictions.collect())
    assert [(row.doc_id, row.held_out) for row in rows] == [
        (doc_id, held_out(doc_id)) for doc_id in sorted(true_langs)
    ]
    accuracy, confidence = np.mean(
        [
            (row.lang_pred == true_langs[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ],
        0,
    )
    assert accuracy > 0.97
    assert confidence == pytest.approx(accuracy, abs=0.03)
    assert get_query_plan(predictions).count("predict_language(") == 1
    assert sorted(queries.language_id(spark, tampered_dir).collect()) == rows


def test_quality_model_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tampered_dir
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        row.predicted == (row.score >= 0.7) and row.held_out == held_out(row.doc_id)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
    assert sorted(queries.quality_scores(spark, tampered_dir).collect()) == rows


def test_language_id_handles_edge_case_texts(spark, languages):
    mixed_language_text = f"{prose(0, 2000, 'aa')} {prose(1, 200_000, 'cc')}"
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS[:5],
                prose(900, 8, "bb").upper(),
                mixed_language_text,
                "漢字",
                "kaki",
            ],
        )
    )
    rows = sorted(language.identify_languages(docs, languages).collect())
    assert [row.lang_pred for row in rows[:7]] == ["und"] * 4 + ["aa", "bb", "cc"]
    assert [row.score for row in rows[:4]] == [0] * 4
    assert rows[7].lang_pred in SYLLABLES
    assert rows[8].score == rows[4].score
    filtered_docs = language.filter_by_language(docs, languages, ["aa", "bb"])
    assert sorted(filtered_docs.collect()) == sorted(
        docs.filter("doc_id IN (4, 5, 8)").collect()
    )
    assert language.identify_languages(docs.limit(0), languages).collect() == []


def test_quality_model_handles_edge_case_texts(spark, quality):
    good_texts = [prose(500), f"{junk(0)} {prose(1, 200_000)}"]
    bad_texts = [*map(junk, range(500, 504)), f"{prose(2)} {junk(2, 9000)}"]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*good_texts, *bad_texts, *EDGE_CASE_TEXTS])
    )
    rows = sorted(quality_model.score_quality(docs, quality).collect())
    assert [row.predicted for row in rows[:7]] == [1] * len(good_texts) + [0] * len(
        bad_texts
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[7].score == rows[8].score == rows[9].score
    filtered_docs = quality_model.filter_by_quality(
        docs.limit(7), quality, min_score=min(rows[0].score, rows[1].score)
    )
    assert sorted(filtered_docs.collect()) == docs.take(2)


def test_empty_training_set_gives_neutral_predictions(spark):
    docs = make_documents_df(spark, [prose(0)])
    predictions = language.identify_languages(docs, language.fit_language_model(docs))
    assert predictions.select("lang_pred", "score").collect() == [("und", 0)]
    model = quality_model.fit_quality_model(
        docs.limit(0), docs.selectExpr("doc_id", "1 AS label")
    )
    assert quality_model.score_quality(docs, model).select(
        "score", "predicted"
    ).collect() == [(0.5, 0)]


def test_ftrl_leaves_uninformative_weights_at_zero():
    rng = np.random.default_rng(0)
    learner = language.Ftrl(1002, 2, rate=1, l1=0.5, l2=0.1)
    for label in rng.integers(2, size=500):
        learner.learn(
            np.array([label, 2 + rng.integers(1000)]),
            np.array([1, 0.3], np.float32),
            label,
        )
    weights = learner.weights()
    assert weights[0, 0] > 1 < weights[1, 1]
    assert not weights[:, 2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    classes = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert language.fit_temperature(4 * logits, classes, np.ones(3)) == pytest.approx(
        4, rel=0.15
    )
