"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose L1 penalty leaves most weights at exactly zero. Probabilities are then calibrated with temperature scaling
(Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from imagelens.llm.models import broadcast_model
from imagelens.llm.text import (
    CharacterBuffer,
    SparseRows,
    bucket_counts,
    iter_decoded_texts,
    iter_text_batches,
)
from imagelens.llm.totals import aggregate_array
from imagelens.llm.training import softmax, sample_training_data

UNDETERMINED = "und"

_NGRAM_LENGTHS = range(1, 5)
_FEATURE_BITS = 18
_CALIBRATION_SHARE = 0.2
# Maximum word counts of the excerpts that augment each training text, since short texts are harder to classify.
_EXCERPT_WORDS = (4, 12, 40)
_TEMPERATURES = np.geomspace(0.1, 10, 101)

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of `weights` and one log prior in `offsets` per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text in a batch."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = softmax(
            tf_idf(texts, self.idf).times(self.weights) / self.temperature
            + self.offsets
        )
        return [
            (
                (self.languages[class_idx], prob)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, class_idx, prob in zip(
                texts, probs.argmax(axis=1), probs.max(axis=1).tolist(), strict=True
            )
        ]


class Ftrl:
    """Follow-the-regularised-leader optimiser for multinomial logistic loss, with per-coordinate learning rates."""

    def __init__(
        self, n_features: int, n_classes: int, rate: float, l1: float, l2: float
    ):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros((n_features, n_classes), np.float32)
        self.spread = np.zeros((n_features, n_classes), np.float32)

    def weights(self) -> np.ndarray:
        """Return the current weights, one row per class."""
        return np.ascontiguousarray(self._leader(self.pull, self.spread).T)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on an example, given the indices and values of its non-zero features."""
        z = self.pull.take(indices, axis=0)
        sqrt_n = self.spread.take(indices, axis=0)
        weights = self._leader(z, sqrt_n)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        self.pull[indices] = z + gradient - (new_sqrt_n - sqrt_n) / self.rate * weights
        self.spread[indices] = new_sqrt_n

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (sqrt_n / self.rate + self.l2)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
    epochs: int = 2,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on `docs` (doc_id, text, lang), skipping rows with a null in any of those columns.

    Document frequencies are computed over all remaining rows. The weights and temperature are fitted on disjoint
    splits of a sample limited to `max_rows` whole texts and `max_bytes`; increase both when there are many languages.
    If no rows remain, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label")).dropna()
    idf = _compute_idf(labelled.select("text"))
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_training_data(docs, labels, max_rows, max_bytes, seed)
    rng = np.random.default_rng(seed)
    examples, source_indices = _build_examples(sample.texts, idf, rng)
    classes = sample.classes[source_indices]
    is_calibration = _calibration_mask(sample.classes)[source_indices]

    learner = Ftrl(len(idf), len(sample.labels), rate, l1, l2)
    for _ in range(epochs):
        for idx in rng.permutation(np.flatnonzero(~is_calibration)):
            learner.learn(*examples[idx], classes[idx])
    weights = learner.weights()
    logits = [
        weights[:, examples[idx][0]] @ examples[idx][1]
        for idx in np.flatnonzero(is_calibration)
    ]
    temperature = fit_temperature(
        np.array(logits), classes[is_calibration], sample.weights
    )
    return LanguageModel(
        sample.labels, idf, weights, np.log(sample.weights), temperature
    )


def fit_temperature(
    logits: np.ndarray, classes: np.ndarray, class_weights: np.ndarray
) -> float:
    """Return the temperature that minimises negative log-likelihood, reweighted to the true class distribution."""
    if not len(classes):
        return 1.0

    def compute_loss(temperature: float) -> float:
        probs = softmax(logits / temperature + np.log(class_weights))[
            np.arange(len(classes)), classes
        ]
        return -class_weights[classes] @ np.log(np.maximum(probs, 1e-300))

    return float(min(_TEMPERATURES, key=compute_loss))


def language_of(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the language predicted from the full text (`lang_pred`) and its probability (`score`).

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first.
    """
    model_broadcast = broadcast_model(spark, model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch in iter_text_batches(iter_decoded_texts(texts))
                for row in model_broadcast.value.predict(batch)
            ],
            result_type,
        )

    return arrow_udf(predict_language, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `lang_pred` and `score` columns from `language_of`, replacing any existing columns with those names.

    Only `text` is read, so nulls in other columns have no effect. Duplicate rows get identical predictions, and
    empty input produces empty output.
    """
    prediction = language_of(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all model languages) with a score of at least `min_score`."""
    prediction = language_of(docs.sparkSession, model)
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency (1 + log count)."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(values * values)).astype(np.float32)
    return counts._replace(values=values / norms[counts.rows])


def _count_ngrams(texts: Sequence[str]) -> SparseRows:
    characters = CharacterBuffer([text.lower() for text in texts])
    return bucket_counts(characters.ngrams(_NGRAM_LENGTHS), len(texts), _FEATURE_BITS)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        counts[-1] += batch.num_rows
        for text_batch in iter_text_batches(iter_decoded_texts(batch["text"])):
            np.add.at(counts, _count_ngrams(text_batch).columns, 1)

    counts = aggregate_array(texts, accumulate, ((1 << _FEATURE_BITS) + 1,))
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _build_examples(
    texts: Sequence[str], idf: np.ndarray, rng: np.random.Generator
) -> tuple[list[_Example], np.ndarray]:
    """Return feature vectors for the texts and their random excerpts, and the source text index of each vector."""
    augmented_texts, source_indices = [], []
    for text_idx, text in enumerate(texts):
        words = text.split()
        lengths = [
            rng.integers(1, max_words + 1)
            for max_words in _EXCERPT_WORDS
            if max_words < len(words)
        ]
        starts = [rng.integers(len(words) - length + 1) for length in lengths]
        augmented_texts += [
            text,
            *(
                " ".join(words[start : start + length])
                for start, length in zip(starts, lengths)
            ),
        ]
        source_indices += [text_idx] * (1 + len(lengths))
    return [
        row
        for batch in iter_text_batches(augmented_texts)
        for row in tf_idf(batch, idf).split()
    ], np.array(source_indices, int)


def _calibration_mask(classes: np.ndarray) -> np.ndarray:
    """Return a stratified calibration mask, rounding counts down so rare classes keep their texts for training."""
    mask = np.zeros(len(classes), bool)
    for class_idx in np.unique(classes):
        indices = np.flatnonzero(classes == class_idx)
        mask[indices[: int(len(indices) * _CALIBRATION_SHARE)]] = True
    return mask
