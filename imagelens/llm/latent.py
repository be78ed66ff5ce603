"""Latent semantic analysis (LSA) of short passages using TF-IDF vectors and a randomised SVD.

The passage matrix A is never materialised. Each task adds its passages to the sketch (A'A)R for a random matrix R,
and the right singular vectors are computed from that small sketch (Halko, Martinsson and Tropp, "Finding Structure
with Randomness", 2011, with the Nyström step that avoids a second pass over the corpus).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from imagelens.llm.models import broadcast_model
from imagelens.llm.text import (
    ALONE,
    JOINING,
    SEPARATOR,
    CharacterBuffer,
    iter_decoded_texts,
    concat_ranges,
    run_starts,
    iter_text_batches,
)
from imagelens.llm.totals import aggregate_array

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_TERM_BITS = 18
_OVERSAMPLING = 16
_QUERIES_PER_VECTOR = 5
_RANDOM_DIRECTIONS = 192
_SKETCH_BATCH_CHARACTERS = 1 << 20
# Each task's sketch has a fixed size regardless of its input, so coalesce small partitions up to this many passages.
_PASSAGES_PER_SKETCH = 1 << 21
_GATHER_BATCH_ROWS = 512
_PARTIAL_SUM_ROWS = 8

# Indexed by code point; the last entry covers everything beyond the BMP. Kana and ideographs are one-character words.
_CHAR_CLASSES = np.where(
    [*(chr(code).isalnum() for code in range(0xFFFF)), True], JOINING, SEPARATOR
)
_CHAR_CLASSES[0x3040:0xA000] *= ALONE


class TermBags:
    """Bag-of-words passages, each stored as two consecutive strides (zero-padded rows of term IDs).

    Sums are computed once per stride and reused by the two passages that overlap it. Terms are deduplicated within
    each stride so that a repeated word cannot dominate. `terms` holds each passage's term IDs in ascending order.
    """

    def __init__(self, strides: np.ndarray, leading: np.ndarray):
        self.strides = np.sort(strides, axis=1)
        self.leading = leading
        self.strides[:, 1:] *= self.strides[:, 1:] != self.strides[:, :-1]
        self.terms = self.strides.take(leading[:, None] + [0, 1], axis=0).reshape(
            -1, PASSAGE_WORDS
        )
        self.terms.sort(axis=1)


class Passages:
    """A batch of texts, tokenised ignoring case and punctuation, with half-overlapping windows covering every word.

    `rows` and `starts` hold the text index and starting word offset of each passage in `bags`.
    """

    def __init__(self, texts: Sequence[str]):
        rows, self._words = CharacterBuffer([text.casefold() for text in texts]).words(
            _CHAR_CLASSES
        )
        self._bounds = np.searchsorted(
            rows, np.arange(len(texts) + 1, dtype=rows.dtype)
        )
        lengths = np.diff(self._bounds)
        n_strides = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        stride_offsets = np.cumsum(n_strides) - n_strides
        strides = np.zeros((n_strides.sum(), STRIDE), np.int32)
        strides.ravel()[concat_ranges(stride_offsets * STRIDE, lengths)] = (
            hashes_to_term_ids(self._words)
        )
        n_passages = np.maximum(n_strides - 1, 0)
        leading = concat_ranges(stride_offsets, n_passages)
        self.rows = np.repeat(np.arange(len(texts)), n_passages)
        self.starts = (leading - stride_offsets[self.rows]) * STRIDE
        self.bags = TermBags(strides, leading)

    def words(self, row: int) -> np.ndarray:
        """Return the word hashes of one text, in order."""
        return self._words[self._bounds[row] : self._bounds[row + 1]]


@dataclass(frozen=True)
class LatentSpace:
    """A projection from TF-IDF vectors to latent coordinates.

    `idf` and `columns` are indexed by term ID. `basis` has one row per column; column 0 is for out-of-vocabulary terms.
    """

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def projector(self) -> np.ndarray:
        """Return `basis` with each row scaled by its term's inverse document frequency."""
        return self.basis * self._column_idf()[:, None]

    def project(self, bags: TermBags, projector: np.ndarray) -> np.ndarray:
        """Project the bags' L2-normalised TF-IDF vectors into the latent space."""
        return self._sums(bags, projector) / np.sqrt(self._squared_lengths(bags.terms))

    def sketch(self, bags: TermBags, projector: np.ndarray) -> np.ndarray:
        """Compute (A'A) times `basis`, where the rows of A are the bags' L2-normalised TF-IDF vectors."""
        projections = self._sums(bags, projector)
        projections /= self._squared_lengths(bags.terms)
        stride_sums = np.zeros((len(bags.strides) + 1, projector.shape[1]), np.float32)
        stride_sums[bags.leading] = projections
        stride_sums[bags.leading + 1] += projections
        columns = self.columns.take(bags.strides).ravel()
        nonzero_indices = np.flatnonzero(columns)
        product = np.zeros_like(projector)
        _scatter_add(
            product, columns[nonzero_indices], stride_sums, nonzero_indices // STRIDE
        )
        return product * self._column_idf()[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact TF-IDF cosine similarity between corresponding rows of two `TermBags.terms` arrays."""
        match_counts = (left[:, :, None] == right[:, None, :]).sum(
            axis=2, dtype=np.uint8
        )
        dot_products = np.vecdot(
            np.square(self.idf.take(left)), match_counts.astype(np.float32)
        )
        return (
            dot_products
            / np.sqrt(self._squared_lengths(left) * self._squared_lengths(right))[:, 0]
        )

    def _sums(self, bags: TermBags, projector: np.ndarray) -> np.ndarray:
        stride_sums = _sum_rows(projector, self.columns.take(bags.strides))
        return (stride_sums[:-1] + stride_sums[1:]).take(bags.leading, axis=0)

    def _squared_lengths(self, terms: np.ndarray) -> np.ndarray:
        weights = self.idf.take(terms)
        duplicates = weights[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        return np.maximum(
            np.vecdot(weights, weights) + 2 * np.vecdot(duplicates, duplicates),
            np.float32(1e-12),
        )[:, None]

    def _column_idf(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.float32), self.idf[self.columns > 0]])


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to 1-based term IDs."""
    return (word_hashes >> (32 - _TERM_BITS)).astype(np.int32) + 1


def fit_latent_space(
    docs_df: DataFrame,
    queries: TermBags,
    rank: int = 112,
    common_terms: int = 2048,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top right singular vectors of the passages in the `text` column of `docs_df`, stacked with `queries`.

    The queries are given the same total weight as the corpus so that the space preserves the differences between
    them. The vocabulary is the query terms plus the `common_terms` most frequent corpus terms. Other terms affect
    only a passage's norm, since they cannot overlap with a query. Each power iteration adds a pass over the corpus.

    When there are far more queries than `rank`, the singular vectors alone cannot distinguish them. Random directions
    orthogonal to those vectors are then added to estimate the part of the cosine similarity lost to truncation.
    """
    texts_df = docs_df.select("text")
    frequencies = aggregate_array(texts_df, _count_passages, ((1 << _TERM_BITS) + 1,))
    n_passages, frequencies[0] = int(frequencies[0]), 0
    idf = np.log((n_passages + 2) / (frequencies + 1)).astype(np.float32)
    in_vocab = np.zeros(len(idf), bool)
    in_vocab[queries.terms] = in_vocab[
        np.argsort(-frequencies, kind="stable")[:common_terms]
    ] = True
    idf[0], in_vocab[0] = 0, False

    sc = docs_df.sparkSession.sparkContext
    tasks_per_core = max(
        math.ceil(n_passages / _PASSAGES_PER_SKETCH / sc.defaultParallelism), 2
    )
    texts_df = texts_df.coalesce(tasks_per_core * sc.defaultParallelism)
    rng = np.random.default_rng(seed)
    sketch = rng.standard_normal((in_vocab.sum() + 1, rank + _OVERSAMPLING), np.float32)
    for _ in range(power_iterations + 1):
        trial_space = LatentSpace(
            idf,
            (np.cumsum(in_vocab) * in_vocab).astype(np.int32),
            np.linalg.qr(sketch).Q,
        )
        query_weight = max(n_passages / max(len(queries.terms), 1), 1)
        sketch = _sketch_corpus(
            texts_df, trial_space
        ) + query_weight * trial_space.sketch(queries, trial_space.projector())
    vectors = _singular_vectors(trial_space.basis, sketch)[:, :rank].astype(np.float32)
    n_random = np.clip(
        len(queries.terms) - _QUERIES_PER_VECTOR * rank, 0, _RANDOM_DIRECTIONS
    )
    random_vectors = rng.standard_normal(
        (len(vectors), n_random), np.float32
    ) / math.sqrt(_RANDOM_DIRECTIONS)
    return replace(
        trial_space,
        basis=np.ascontiguousarray(
            np.hstack(
                [vectors, random_vectors - vectors @ (vectors.T @ random_vectors)]
            )
        ),
    )


def _count_passages(frequencies: np.ndarray, rows: pa.RecordBatch) -> None:
    """Accumulate the number of passages containing each term, with the total passage count at index 0."""
    for batch in iter_text_batches(iter_decoded_texts(rows["text"])):
        terms = Passages(batch).bags.terms
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        n_passages = frequencies[0] + len(terms)
        np.add.at(frequencies, terms.ravel(), 1)
        frequencies[0] = n_passages


def _sketch_corpus(texts_df: DataFrame, trial_space: LatentSpace) -> np.ndarray:
    broadcast_space = broadcast_model(texts_df.sparkSession, trial_space)

    def update_sketch(sketch: np.ndarray, rows: pa.RecordBatch) -> None:
        projector = broadcast_space.value.projector()
        for batch in iter_text_batches(
            iter_decoded_texts(rows["text"]), _SKETCH_BATCH_CHARACTERS
        ):
            sketch += broadcast_space.value.sketch(Passages(batch).bags, projector)

    return aggregate_array(texts_df, update_sketch, trial_space.basis.shape, np.float32)


def _singular_vectors(trial_basis: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of the Nyström approximation S (R'S)^-1 S' of A'A, by descending eigenvalue."""
    sketch = sketch.astype(np.float64)
    core = trial_basis.T @ sketch
    eigvals, eigvecs = np.linalg.eigh((core + core.T) / 2)
    above_tol = eigvals > max(eigvals.max(), 0) * 1e-6
    return np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    ).U


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` selected by each row of `indices`, and append a row of zeros."""
    sums = np.empty((len(indices) + 1, table.shape[1]), np.float32)
    sums[-1] = 0
    ones = np.ones(indices.shape[1], np.float32)
    step = _GATHER_BATCH_ROWS // indices.shape[1]
    for start in range(0, len(indices), step):
        np.matmul(
            ones,
            table.take(indices[start : start + step], axis=0),
            out=sums[:-1][start : start + step],
        )
    return sums


def _scatter_add(
    totals: np.ndarray, keys: np.ndarray, table: np.ndarray, indices: np.ndarray
) -> None:
    """Apply `totals[key] += table[index]` for each (key, index) pair. The last row of `table` must be all zeros.

    Uses a tree reduction: each key's rows are summed in small chunks padded with the zero row, and the partial sums
    are then reduced the same way.
    """
    packed = np.sort(keys.astype(np.int64) << 32 | indices)
    keys, indices = packed >> 32, packed & 0xFFFFFFFF
    starts = run_starts(keys)
    keys = keys[starts]
    counts = np.diff(starts, append=len(indices))
    while len(keys):
        n_chunks = -(-counts // _PARTIAL_SUM_ROWS)
        chunk_offsets = np.cumsum(n_chunks) - n_chunks
        chunks = np.full((n_chunks.sum(), _PARTIAL_SUM_ROWS), len(table) - 1)
        chunks.ravel()[
            concat_ranges(chunk_offsets * _PARTIAL_SUM_ROWS, counts)
        ] = indices
        table = _sum_rows(table, chunks)
        done = n_chunks == 1
        totals[keys[done]] += table[chunk_offsets[done]]
        keys = keys[~done]
        counts = n_chunks[~done]
        indices = concat_ranges(chunk_offsets[~done], n_chunks[~done])
