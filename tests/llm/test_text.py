"""Tests that the NumPy kernels give the same results regardless of a text's position in the batch."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from imagelens.llm.text import (
    CharacterBuffer,
    bucket_counts,
    iter_decoded_texts,
    iter_text_batches,
)
from imagelens.llm.totals import aggregate_array
from imagelens.llm.training import sample_training_data
from tests.llm.corpus import make_documents_df, prose

TEXTS = st.lists(st.text("ab é😀\n", max_size=30), min_size=1, max_size=5)


def assert_hashes_one_to_one(occurrences, expected: list[tuple[int, str]]) -> None:
    assert occurrences.rows.tolist() == [row for row, _ in expected]
    pairs = set(
        zip(occurrences.hashes.tolist(), (text for _, text in expected), strict=True)
    )
    assert (
        len(pairs)
        == len({text for _, text in pairs})
        == len({value for value, _ in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    words = [(row, word) for row, text in enumerate(texts) for word in text.split()]
    assert_hashes_one_to_one(CharacterBuffer(texts).words(), words)


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_are_extracted_from_space_padded_words(texts):
    for length, actual in enumerate(CharacterBuffer(texts).ngrams(range(1, 6)), 1):
        padded = [
            (row, f" {word} ")
            for row, text in enumerate(texts)
            for word in text.split()
        ]
        ngrams = [
            (row, word[start : start + length])
            for row, word in padded
            for start in range(len(word) - length + 1)
        ]
        assert_hashes_one_to_one(
            actual, [(row, ngram) for row, ngram in ngrams if ngram != " "]
        )


@settings(deadline=None)
@given(TEXTS)
def test_counts_are_independent_of_chunk_size(texts):
    def compute_counts(buffer: CharacterBuffer) -> list:
        counts = bucket_counts(
            [buffer.words(), *buffer.ngrams(range(1, 5))], len(texts), 12
        )
        return [array.tolist() for array in counts[:3]]

    assert compute_counts(
        CharacterBuffer(texts, stretch_characters=3)
    ) == compute_counts(CharacterBuffer(texts))


def test_bucket_counts_are_computed_per_text():
    counts = bucket_counts([CharacterBuffer(["a b a", "", "a"]).words()], 3, 20)
    assert [sorted(values) for _, values in counts.split()] == [[1, 2], [], [1]]


def test_batching_does_not_split_texts_and_handles_invalid_utf8():
    texts = list(iter_decoded_texts(pa.array([b"ab\xff", None, b"x" * 50, b"c"])))
    assert list(iter_text_batches(texts, 10)) == [["ab�", "", "x" * 50], ["c"]]


def test_arrays_are_summed_over_all_tasks(spark):
    def accumulate(acc, batch):
        np.add.at(acc.reshape(-1), batch["id"].to_numpy() % 600, 1)

    assert (
        aggregate_array(spark.range(0, 1800, 1, 3), accumulate, (2, 300)) == 3
    ).all()
    assert not aggregate_array(spark.range(0), accumulate, (2, 300)).any()


def test_training_sample_respects_limits_and_retains_minority_class(spark):
    docs = make_documents_df(
        spark, [prose(seed, 20) for seed in range(600)] + ["x " * 50_000]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 100 = 0) AS label")
    sample = sample_training_data(
        docs.union(docs), labels, max_rows=100, max_bytes=6000, seed=0
    )
    assert sum(len(text.encode()) for text in sample.texts) <= 6000
    assert len(set(sample.texts)) == len(sample.texts)
    class_counts = Counter(sample.classes.tolist())
    assert (class_counts[1], sample.weights[1]) == (6, 1)
    assert 300 < class_counts[0] * sample.weights[0] < 1200
    assert (
        sample_training_data(docs.repartition(3), labels, 100, 6000, seed=0).texts
        == sample.texts
    )
