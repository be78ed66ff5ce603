"""A supervised, fastText-style quality classifier based on averaged subword embeddings.

As in Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), every hashed word, word bigram and
character n-gram has a learnt embedding. A document's embeddings are mean-pooled and passed to a softmax layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from imagelens.llm.text import (
    CharacterBuffer,
    Occurrences,
    SparseRows,
    bucket_counts,
    iter_decoded_texts,
    mix_hashes,
    iter_text_batches,
)
from imagelens.llm.training import Sample, softmax, sample_training_data

MIN_SCORE = 0.7

_NGRAM_LENGTHS = range(3, 5)
_FEATURE_BITS = 19
# All bigrams of two identical words share this hash, so repetition is detected even for words unseen in training.
_REPEAT_MARKER = np.uint32(1)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hashed feature, plus the softmax weights and bias for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
    embedding_dim: int = 8,
    steps: int = 12_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier on `docs` (doc_id, text) and `labels` (doc_id, label), ignoring labels other than 0 and 1.

    Training runs `steps` single-example updates on a sample of untruncated texts, capped at `max_rows` and `max_bytes`.
    With no labelled texts every score is 0.5; with only one class, every score is biased towards that class.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    return train(
        sample_training_data(docs, valid_labels, max_rows, max_bytes, seed),
        embedding_dim,
        steps,
        seed,
    )


def train(
    sample: Sample,
    embedding_dim: int,
    steps: int,
    seed: int,
    embedding_lr: float = 30.0,
    output_lr: float = 0.02,
) -> QualityModel:
    """Minimise cross-entropy with stochastic gradient descent, decaying the learning rates linearly to zero.

    Each feature contributes little to a document's mean, so the embeddings need a much higher learning rate than the
    softmax layer. They are initialised to zero, so features unseen in training add nothing to the logits.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _FEATURE_BITS, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    examples = [
        row
        for batch in iter_text_batches(sample.texts)
        for row in compute_feature_frequencies(batch).split()
    ]
    order = np.resize(rng.permutation(len(examples)), steps if examples else 0)
    for step, example_index in enumerate(order):
        feature_ids, frequencies = examples[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        doc_embedding = frequencies @ vectors
        error = softmax(doc_embedding @ output_weights + bias)
        error[sample.labels[sample.classes[example_index]]] -= 1
        error *= 1 - step / steps
        embeddings[feature_ids] = vectors - np.outer(
            frequencies, embedding_lr * (output_weights @ error)
        )
        output_weights -= output_lr * np.outer(doc_embedding, error)
        bias -= output_lr * error
    if len(sample.labels) == 2:
        # The sample is class-balanced, so adjust the bias to restore the original class priors.
        bias += np.log(sample.weights)
    return QualityModel(embeddings, output_weights, bias)


def compute_feature_frequencies(texts: Sequence[str]) -> SparseRows:
    """Compute the relative frequency of each hashed feature (word, word bigram or character n-gram) per text."""
    characters = CharacterBuffer(texts)
    words = characters.words()
    first = words.hashes[:-1]
    second = words.hashes[1:]
    same_text = words.rows[:-1] == words.rows[1:]
    bigrams = Occurrences(
        words.rows[1:][same_text],
        np.where(first == second, _REPEAT_MARKER, mix_hashes(first) + second)[
            same_text
        ],
    )
    counts = bucket_counts(
        chain([words, bigrams], characters.ngrams(_NGRAM_LENGTHS)),
        len(texts),
        _FEATURE_BITS,
    )
    return counts._replace(
        values=counts.values / counts.row_sums(counts.values)[counts.rows]
    )


def quality_of(
    spark: SparkSession, model: QualityModel, text_col: Column | str = "text"
) -> Column:
    """Return the probability of label 1 for the full text. Text that is null or has no words gets a zero embedding."""
    # Averaging commutes with the linear layer, so only the two logits per feature need to be broadcast.
    broadcast_logits = spark.sparkContext.broadcast(
        np.ascontiguousarray((model.embeddings @ model.output).T)
    )
    bias = model.bias

    def predict_quality(texts: pa.Array) -> pa.Array:
        logits = [
            compute_feature_frequencies(batch).times(broadcast_logits.value)
            for batch in iter_text_batches(iter_decoded_texts(texts))
        ]
        return pa.array(
            softmax(np.concatenate([np.zeros((0, 2)), *logits]) + bias)[:, 1]
        )

    return arrow_udf(predict_quality, "double")(text_col)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least `min_score`, otherwise 0).

    Scoring uses only `text`, without truncation. Null or empty text is scored from the softmax bias alone.
    Duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    score = quality_of(docs.sparkSession, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= min_score).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(quality_of(docs.sparkSession, model) >= min_score)
