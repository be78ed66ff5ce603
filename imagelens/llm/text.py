"""Word tokenization and character n-grams, as Spark expressions and as NumPy kernels over batches of full texts."""

import itertools
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, lit, translate

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SEPARATOR, JOINING, ALONE = np.arange(3, dtype=np.uint8)

# Sized so that a batch's arrays fit in the CPU cache, and a row index and a 20-bit bucket pack into 32 bits.
_BATCH_CHARACTERS = 1 << 17
_BATCH_TEXTS = 1 << 12
_MAX_BUFFERED_PARTS = 8

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

_SPACE_CODE_POINT = np.uint32(ord(" "))
_SPACE_OR_CONTROL_PATTERN = re.compile(r"[\x00-\x20]")
# Odd multipliers: the polynomial hash base, and 2^32 divided by the golden ratio for bit mixing.
_HASH_BASE = 0x01000193
_MIX_MULTIPLIER = np.uint32(0x9E3779B1)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return array_remove(F.split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows suits numeric data. For documents that is tens of megabytes, and each task holds
    several copies off-heap. DataFrames are evaluated lazily, so the setting is left in place on the session.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield the bytes of each text, treating null as empty."""
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (value.decode(errors="replace") for value in iter_utf8_bytes(texts))


def iter_text_batches(
    texts: Iterable[str], target_chars: int = _BATCH_CHARACTERS
) -> Iterator[list[str]]:
    """Batch consecutive texts without splitting them, flushing at `target_chars` characters or `_BATCH_TEXTS` texts."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text)
        if n_chars >= target_chars or len(batch) == _BATCH_TEXTS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


class Occurrences(NamedTuple):
    """Word or n-gram occurrences, each stored as its text's index in the batch and a 32-bit hash."""

    rows: np.ndarray
    hashes: np.ndarray


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.n_rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of `weights`."""
        return np.stack(
            [
                self.row_sums(self.values * weight_row[self.columns])
                for weight_row in weights
            ],
            axis=1,
        )

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the column indices and values of each row."""
        row_starts = np.searchsorted(self.rows, np.arange(1, self.n_rows))
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        return list(
            zip(
                np.split(columns, row_starts), np.split(values, row_starts), strict=True
            )
        )


class CharacterBuffer:
    """A batch of concatenated texts, each padded with spaces. Control characters are treated as spaces.

    The buffer is processed in chunks that end at a space, so very long texts do not require large arrays.
    """

    def __init__(
        self, texts: Sequence[str], stretch_characters: int = 2 * _BATCH_CHARACTERS
    ):
        self._joined = f" {'  '.join(texts)} "
        self._bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
        self._stretch_characters = stretch_characters

    def words(self, char_classes: np.ndarray | None = None) -> Occurrences:
        """Split the texts on spaces and hash each word.

        `char_classes` optionally maps each code point to SEPARATOR (delimiter), JOINING (part of a word) or ALONE
        (single-character word). Its last entry also applies to all higher code points.
        """
        chunk_results = []
        for code_points, rows in self._stretches():
            char_class = (
                code_points != _SPACE_CODE_POINT
                if char_classes is None
                else char_classes.take(code_points, mode="clip")
            )
            in_word = char_class != SEPARATOR
            is_joining = char_class == JOINING
            is_boundary = ~(is_joining[:-1] & is_joining[1:])
            before_starts = np.flatnonzero(in_word[1:] & is_boundary)
            ends = np.flatnonzero(in_word[:-1] & is_boundary)
            prefix_hashes = np.cumsum(
                code_points * _powers(_HASH_BASE, len(code_points)), dtype=np.uint32
            )
            hashes = (prefix_hashes[ends] - prefix_hashes[before_starts]) * _powers(
                pow(_HASH_BASE, -1, 1 << 32), len(code_points)
            )[before_starts]
            chunk_results.append((rows[ends], mix_hashes(hashes)))
        return Occurrences(*map(np.concatenate, zip(*chunk_results, strict=True)))

    def ngrams(self, lengths: range) -> Iterator[Occurrences]:
        """Yield the character n-grams within each space-padded word, grouped by chunk and n-gram length."""
        for code_points, rows in self._stretches():
            in_word = code_points != _SPACE_CODE_POINT
            hashes, is_valid = code_points, in_word
            for length in range(1, lengths.stop):
                if length > 1:
                    hashes = (
                        hashes[:-1] * np.uint32(_HASH_BASE) + code_points[length - 1 :]
                    )
                if length == 2:
                    is_valid = in_word[:-1] | in_word[1:]
                elif length == 3:
                    is_valid = in_word[1:-1]
                elif length > 3:
                    is_valid = is_valid[:-1] & in_word[length - 2 : -1]
                if length in lengths:
                    indices = np.flatnonzero(is_valid)
                    yield Occurrences(rows[indices], hashes[indices])

    def _stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's code points and their text indices. Chunks start and end with a space."""
        start, end = 0, len(self._joined) - 1
        while start < end:
            stop = _SPACE_OR_CONTROL_PATTERN.search(
                self._joined, min(start + self._stretch_characters, end)
            ).end()
            code_points = np.maximum(
                np.frombuffer(self._joined[start:stop].encode("utf-32-le"), np.uint32),
                _SPACE_CODE_POINT,
            )
            lengths = np.diff(self._bounds.clip(start, stop))
            yield code_points, np.repeat(
                np.arange(len(lengths), dtype=np.uint32), lengths
            )
            start = stop - 1


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 32-bit values."""
    mixed = hashes * _MIX_MULTIPLIER
    return (mixed ^ (mixed >> 15)) * _MIX_MULTIPLIER


def bucket_counts(parts: Iterable[Occurrences], n_rows: int, bits: int) -> SparseRows:
    """Hash features into 2^`bits` buckets and count them for each text in a batch. `bits` must be at most 20."""
    key_arrays = (
        (part.rows << bits) | (mix_hashes(part.hashes) >> (32 - bits)) for part in parts
    )
    keys = counts = np.zeros(0, np.intp)
    for key_batch in itertools.batched(key_arrays, _MAX_BUFFERED_PARTS):
        sorted_keys = np.sort(np.concatenate(key_batch))
        starts = run_starts(sorted_keys)
        needs_merge = len(keys) > 0
        keys = np.append(keys, sorted_keys[starts])
        counts = np.append(counts, np.diff(starts, append=len(sorted_keys)))
        if needs_merge:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
    return SparseRows(
        keys >> bits, keys & ((1 << bits) - 1), counts.astype(np.float32), n_rows
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Compute base^1 through base^count modulo 2^32 as the outer product of two small tables."""
    low = np.cumprod(np.full(512, base, np.uint32), dtype=np.uint32)
    high = np.full(count // 512 + 1, low[-1])
    high[0] = 1
    return np.multiply.outer(np.cumprod(high, dtype=np.uint32), low).ravel()[:count]
