"""Benchmark contamination detection: latent semantic retrieval followed by word-order and answer verification."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from imagelens.llm.documents import deduplicate_by_doc_id
from imagelens.llm.latent import (
    PASSAGE_WORDS,
    TermBags,
    LatentSpace,
    Passages,
    fit_latent_space,
    hashes_to_term_ids,
)
from imagelens.llm.models import broadcast_model
from imagelens.llm.text import iter_decoded_texts, iter_text_batches
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize_parquet

_TILE_SIZE = 1024
_EVIDENCE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)
_EVIDENCE_SCHEMA = "kind string, lcs_share double, answer_found boolean, cosine double, near_word bigint"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage is a candidate if its cosine similarity with an item chunk is at least `min_cosine`. The threshold is
    lower for chunks shorter than a passage. If the surrounding words cover `min_overlap` of the chunk's IDF weight,
    the match is classified as:

    - `copy` if the longest common subsequence (LCS) with the item covers `copy_share` of the item's words, or else
    - `paraphrase` if the LCS covers `paraphrase_share`, and `answer_share` of the answer's words appear in order.

    Otherwise, the match is an `excerpt` if it contains `excerpt_words` consecutive words of the item.

    If an item has no answer, its last `answer_words` words are used instead. Items with fewer than `min_words`
    words are ignored because they would match by chance.
    """

    min_cosine: float = 0.33
    min_overlap: float = 0.5
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    answer_share: float = 0.8
    excerpt_words: int = 13
    answer_words: int = 5
    min_words: int = 5


class BenchmarkItem(NamedTuple):
    """A benchmark row's index and the word hashes of its text and answer."""

    number: int
    words: list[int]
    answer: list[int]


class ItemChunk(NamedTuple):
    """A contiguous span of an item's words, no longer than a passage."""

    item: BenchmarkItem
    words: list[int]


class BenchmarkSearcher:
    """Indexes item chunks in a latent space and searches batches of texts for matches."""

    def __init__(
        self, pieces: Sequence[ItemChunk], space: LatentSpace, criteria: MatchCriteria
    ):
        self.pieces = pieces
        self.space = space
        self.criteria = criteria
        self.projector = space.projector()
        self.bags = chunks_to_bags(pieces)
        vectors = space.project(self.bags, self.projector)
        # Truncation shrinks a chunk's vector. Divide by its squared norm so an exact copy still has cosine 1.
        self.vectors = vectors / np.maximum(
            np.square(vectors).sum(axis=1, keepdims=True), np.float32(1e-12)
        )
        length_ratios = np.array(
            [len(chunk.words) / PASSAGE_WORDS for chunk in pieces], np.float32
        )
        self.floors = criteria.min_cosine * np.sqrt(length_ratios)

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, chunk index, exact cosine) for pairs whose latent cosine meets the chunk's threshold.

        False positives increase with the number of chunks in the space, but their exact cosine is far below the
        threshold, so they are filtered out.
        """
        embeddings = self.space.project(passages.bags, self.projector)
        for top, left in itertools.product(
            range(0, len(embeddings), _TILE_SIZE),
            range(0, len(self.pieces), _TILE_SIZE),
        ):
            is_candidate = (
                embeddings[top : top + _TILE_SIZE]
                @ self.vectors[left : left + _TILE_SIZE].T
                >= self.floors[left:][:_TILE_SIZE]
            )
            flat_indices = np.flatnonzero(is_candidate)
            for start in range(0, len(flat_indices), _TILE_SIZE):
                rows, columns = np.add(
                    np.divmod(
                        flat_indices[start : start + _TILE_SIZE], is_candidate.shape[1]
                    ),
                    [[top], [left]],
                )
                exact_cosines = self.space.cosines(
                    passages.bags.terms[rows], self.bags.terms[columns]
                )
                mask = exact_cosines >= self.floors[columns] / 2
                yield from zip(
                    rows[mask].tolist(),
                    columns[mask].tolist(),
                    exact_cosines[mask].tolist(),
                    strict=True,
                )

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], dict]:
        """Return the best evidence for each verified match, keyed by (text index, item index)."""
        passages, matches = Passages(texts), {}
        for passage_idx, chunk_idx, cosine in self.candidates(passages):
            chunk = self.pieces[chunk_idx]
            row = int(passages.rows[passage_idx])
            start = int(passages.starts[passage_idx])
            best_share = matches.get((row, chunk.item.number), {"lcs_share": 0})[
                "lcs_share"
            ]
            if best_share < 1 and (
                evidence := self.verify(chunk, passages.words(row), start)
            ):
                if evidence["lcs_share"] > best_share:
                    matches[row, chunk.item.number] = {
                        **evidence,
                        "cosine": round(cosine, 3),
                        "near_word": start,
                    }
        return matches

    def verify(self, chunk: ItemChunk, words: np.ndarray, start: int) -> dict | None:
        """Compare the words around the passage at `start` with the chunk's item and return match evidence, or None."""
        item, criteria = chunk.item, self.criteria
        chunk_window = words[
            max(start - PASSAGE_WORDS, 0) : start + 2 * PASSAGE_WORDS
        ].tolist()
        chunk_words = set(chunk.words)
        has_overlap = self._weight(
            chunk_words.intersection(chunk_window)
        ) >= criteria.min_overlap * self._weight(chunk_words)
        has_excerpt = has_common_ngram(item.words, chunk_window, criteria.excerpt_words)
        if not (has_overlap or has_excerpt):
            return None
        # A paraphrase may reorder the item's parts, so widen the window to fit the whole item on either side.
        margin = len(item.words) + len(item.answer) + PASSAGE_WORDS // 2
        item_window = words[
            max(start - margin, 0) : start + PASSAGE_WORDS + margin
        ].tolist()
        lcs_share = lcs_length(item.words, item_window) / len(item.words)
        answer_found = lcs_length(
            item.answer, item_window
        ) >= criteria.answer_share * len(item.answer)
        if has_overlap and lcs_share >= criteria.copy_share:
            kind = "copy"
        elif has_overlap and lcs_share >= criteria.paraphrase_share and answer_found:
            kind = "paraphrase"
        elif has_excerpt:
            kind = "excerpt"
        else:
            return None
        return {"kind": kind, "lcs_share": lcs_share, "answer_found": answer_found}

    def _weight(self, words: set[int]) -> float:
        return self.space.idf[hashes_to_term_ids(np.fromiter(words, np.uint32))].sum()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = 4 << 20,
    **space_options,
) -> DataFrame:
    """Return one row per match between a row of `docs` (doc_id, text) and an item of `benchmark` (item_id, text).

    The benchmark may include an `answer` column. Matching ignores case and punctuation and covers every passage of
    every text. Null or empty texts on either side never match. The output columns are doc_id, item_id, `kind` (see
    `MatchCriteria`), lcs_share, answer_found, and the cosine and word offset (`near_word`) of the matching passage.
    Ties go to the first passage searched. Null IDs are preserved, duplicate documents produce duplicate rows, and
    items are deduplicated. The result is empty if either input is empty. Other columns are ignored.

    The benchmark's size is computed first so it can be broadcast in blocks of about `block_bytes`. Each block has
    its own latent space and search pass. `space_options` are passed to `fit_latent_space`.
    """
    answer_col = col("answer") if "answer" in benchmark.columns else lit(None)
    items = (
        benchmark.select("item_id", "text", answer_col.cast("string").alias("answer"))
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.select(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 0
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    matches = None
    for block_idx in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        block_matches = _search(
            docs.select("doc_id", "text"),
            block_items.sort_by("text"),
            criteria,
            space_options,
            items,
        )
        matches = (
            block_matches if matches is None else matches.unionByName(block_matches)
        )
    return matches


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return one row per distinct doc_id with a `contaminated` flag and its best match from `find_benchmark_matches`.

    The best match has the highest `lcs_share`, with ties broken by the smallest `item_id`. Match columns are null
    for clean documents. Rows with the same ID, including null, share one result.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    evidence_cols = matches.columns[1:]
    ranked = matches.select(
        "doc_id",
        struct((-col("lcs_share")).alias("rank"), *evidence_cols).alias("best"),
    )
    best_matches = (
        ranked.groupBy("doc_id")
        .agg(F.min("best").alias("best"))
        .withColumnRenamed("doc_id", "matched_id")
    )
    report = (
        docs.select("doc_id")
        .distinct()
        .join(best_matches, expr("doc_id <=> matched_id"), "left")
    )
    return report.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        *(f"best.{name}" for name in evidence_cols),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a benchmark item, after removing null IDs and deduplicating by `doc_id`."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = (
        find_benchmark_matches(docs, benchmark, **options).select("doc_id").distinct()
    )
    return lookup(docs, contaminated_ids, ["doc_id"], "left_anti", wide=True)


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using one bit per word of `pattern` (Crochemore et al. 2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def has_common_ngram(pattern: Sequence[int], words: Sequence[int], length: int) -> bool:
    """Return whether `pattern` and `words` share an n-gram of `length` words."""
    if b"\x01" * length not in bytes(map(set(pattern).__contains__, words)):
        return False
    pattern_ngrams, text_ngrams = (
        zip(*(sequence[offset:] for offset in range(length)))
        for sequence in (pattern, words)
    )
    return not set(text_ngrams).isdisjoint(pattern_ngrams)


def chunk_items(
    texts: Sequence[str], answers: Sequence[str], criteria: MatchCriteria
) -> list[ItemChunk]:
    """Split each item of at least `criteria.min_words` words into evenly sized chunks with 50% overlap."""
    chunks = []
    for item_idx, text_and_answer in enumerate(zip(texts, answers, strict=True)):
        passages = Passages(text_and_answer)
        words, answer = passages.words(0).tolist(), passages.words(1).tolist()
        if len(words) >= max(criteria.min_words, 1):
            item = BenchmarkItem(
                item_idx, words, answer or words[-criteria.answer_words :]
            )
            boundaries = (
                np.linspace(
                    0, len(words), 2 * math.ceil(len(words) / PASSAGE_WORDS) + 1
                )
                .astype(int)
                .tolist()
            )
            chunks += [
                ItemChunk(item, words[start:stop])
                for start, stop in zip(boundaries, boundaries[2:])
            ]
    return chunks


def chunks_to_bags(pieces: Sequence[ItemChunk]) -> TermBags:
    """Convert chunks to term bags, treating each chunk as one passage."""
    terms = np.zeros((len(pieces), PASSAGE_WORDS), np.int32)
    for row, chunk in zip(terms, pieces, strict=True):
        row[: len(chunk.words)] = hashes_to_term_ids(np.array(chunk.words, np.uint32))
    return TermBags(terms.reshape(-1, PASSAGE_WORDS // 2), 2 * np.arange(len(pieces)))


def _search(
    docs: DataFrame,
    block: pa.Table,
    criteria: MatchCriteria,
    space_options: dict,
    items: DataFrame,
) -> DataFrame:
    chunks = chunk_items(
        list(iter_decoded_texts(block["text"])),
        list(iter_decoded_texts(block["answer"])),
        criteria,
    )
    space = fit_latent_space(docs, chunks_to_bags(chunks), **space_options)
    searcher_broadcast = broadcast_model(
        docs.sparkSession,
        (BenchmarkSearcher(chunks, space, criteria), block["item_id"]),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, item_ids = searcher_broadcast.value
        for batch in batches:
            offset, matches = 0, {}
            for texts in iter_text_batches(iter_decoded_texts(batch["text"])):
                matches |= {
                    (offset + row, item_idx): evidence
                    for (row, item_idx), evidence in searcher.search(texts).items()
                }
                offset += len(texts)
            if matches:
                row_indices, item_indices = map(list, zip(*matches, strict=True))
                ids = [
                    batch["doc_id"].take(row_indices),
                    item_ids.take(item_indices).combine_chunks(),
                ]
                columns = [
                    *ids,
                    *pa.array(matches.values(), _EVIDENCE_ARROW_TYPE).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "item_id", *_EVIDENCE_ARROW_TYPE.names]
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, {_EVIDENCE_SCHEMA}"
    return materialize_parquet(docs.mapInArrow(search_partition, schema))
