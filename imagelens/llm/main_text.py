"""Main content extraction from HTML using maximum subsequence segmentation.

Words get positive scores and tags negative ones, and a linear scan finds the contiguous span with the highest sum
(Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009). Token
weights are learnt from how often tokens with the same features occur inside the article on labelled pages.
"""

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from imagelens.llm.html_tokens import (
    ARTICLE_MARK,
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    MAIN_MARK,
    NAMED_MARK,
    Token,
    tokenize,
)
from imagelens.llm.text import iter_decoded_texts
from imagelens.llm.totals import aggregate_array
from imagelens.llm.training import deterministic_uniform

# Each token has four features. The first is its zone: the page region that the markup indicates, e.g. boilerplate.
_PLAIN, _FURNITURE, _MARKED, _MARKED_FURNITURE, _BESIDE_MARK = range(5)
# The second is its tag name (for text, the enclosing block's). Containers share one index, and unlisted tags another.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "b blockquote br cite code em i p pre q strong sub sup u".split()
)
_TAG_NAMES = [
    "div",
    "span",
    "a",
    "img",
    *sorted((BLOCK_TAGS | _PROSE_TAGS) - CONTAINER_TAGS),
]
_TAG_INDEX = dict.fromkeys(CONTAINER_TAGS, 0) | {
    name: index for index, name in enumerate(_TAG_NAMES)
}
# The last two are an in-link flag and a length bin: 0 for tags, and for text the binned word count of its line.
_LINE_LENGTH_BINS = (1, 5, 13, 31)
_FEATURE_CARDINALITIES = (5, len(_TAG_NAMES), 2, len(_LINE_LENGTH_BINS) + 1)

# Penalty for a tag that is certainly outside the article, relative to a word that is certainly inside it.
_TAG_COST = 3.25
# Pseudo-count for smoothing towards the prior. Feature combinations unseen in training use the prior alone.
_PRIOR_TOKENS = 20


class Page:
    """A tokenised HTML page, with per-token flags for boilerplate and for being inside the marked article element."""

    def __init__(self, html: str):
        self.tokens = tokenize(html)
        self.texts = [token for token in self.tokens if token.n_words]
        wrapper = self._wrapper()
        self.is_furniture = [
            token.element.furniture not in (None, wrapper) for token in self.tokens
        ]
        content_tokens = [
            token for token in self.texts if token.element.furniture in (None, wrapper)
        ]
        self.mark = _select_article_marker(content_tokens)
        self.is_marked = [
            bool(token.element.marks & self.mark) for token in self.tokens
        ]

    def kinds(self, use_hints: bool = True) -> list[tuple[int, int, int, int]]:
        """Return each token's features. If `use_hints` is false, the zone ignores semantic tags and class names."""
        words_per_line = Counter()
        for token in self.texts:
            words_per_line[token.line] += token.n_words
        features = []
        for token, is_boilerplate, is_marked in zip(
            self.tokens, self.is_furniture, self.is_marked, strict=True
        ):
            if is_marked:
                zone = _MARKED_FURNITURE if is_boilerplate else _MARKED
            else:
                zone = (
                    _FURNITURE
                    if is_boilerplate
                    else (
                        _BESIDE_MARK
                        if self.mark and not _is_headline(token)
                        else _PLAIN
                    )
                )
            is_tag = token.text is None
            tag_index = _TAG_INDEX.get(
                (token.element if is_tag else token.element.block).name, 1
            )
            length_bin = (
                0
                if is_tag
                else max(
                    bisect.bisect(_LINE_LENGTH_BINS, words_per_line[token.line]), 1
                )
            )
            features.append(
                (
                    zone if use_hints else _PLAIN,
                    tag_index,
                    int(token.element.in_link),
                    length_bin,
                )
            )
        return features

    def lines(self) -> Iterator[tuple[int, str]]:
        """Yield (line number, text) for each non-empty line, with boilerplate removed and whitespace collapsed."""
        content_tokens = (
            token
            for token, is_boilerplate in zip(self.tokens, self.is_furniture)
            if token.text and not is_boilerplate
        )
        for line_number, tokens in itertools.groupby(
            content_tokens, lambda token: token.line
        ):
            if text := " ".join("".join(token.text for token in tokens).split()):
                yield line_number, text

    def article(self, weights: dict[tuple, float]) -> str:
        """Return the lines that overlap the highest-scoring span, excluding any nested boilerplate."""
        scores = [
            weights[features] * (1 if token.text is None else token.n_words)
            for token, features in zip(self.tokens, self.kinds(), strict=True)
        ]
        start, stop = find_max_score_span(scores)
        if start == stop:
            return ""
        first_line = self.tokens[start].line
        last_line = self.tokens[stop - 1].line
        return "\n".join(
            text
            for line_number, text in self.lines()
            if first_line <= line_number <= last_line
        )

    def labels(self, article_text: str) -> list[bool] | None:
        """Label the tokens inside the article, using `article_text` if given, otherwise the <article> element."""
        if not article_text:
            return self.is_marked if self.mark == ARTICLE_MARK else None
        article_lines = {" ".join(line.split()) for line in article_text.split("\n")}
        line_numbers = [
            line_number for line_number, text in self.lines() if text in article_lines
        ]
        if not line_numbers:
            return None
        # A line's closing tag has the next line's number.
        return [
            line_numbers[0] <= token.line <= line_numbers[-1] + (token.text is None)
            for token in self.tokens
        ]

    def _wrapper(self) -> object:
        """Return the element, if any, that looks like boilerplate but wraps the article, such as a page-wide form."""
        word_counts, candidates = Counter(), set()
        for token in self.texts:
            word_counts[token.element.furniture] += token.n_words * (
                not token.element.in_link
            )
            if token.element.marks >= NAMED_MARK or _is_headline(token):
                candidates.add(token.element.furniture)
        largest = max(word_counts, key=word_counts.get, default=None)
        wraps_article = (
            None not in candidates
            and largest in candidates
            and word_counts[largest] > 4 * word_counts[None]
        )
        return (
            largest
            if wraps_article and 2 * word_counts[largest] > word_counts.total()
            else None
        )


def find_max_score_span(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, or an empty span if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_span = (start, index + 1)
    return best_span


def fit_token_weights(
    pages: DataFrame,
    article_col: Column | str | None = None,
    max_pages: int = 20_000,
    seed: int = 0,
) -> dict[tuple, float]:
    """Fit a weight per token feature combination on a sample of at most `max_pages` rows of `pages` (page_id, html).

    Labels come from the ground-truth text in `article_col` (one line per block), falling back to the page's <article>
    element. Unlabelled pages are skipped. Each labelled page is counted both with and without markup hints, so the
    weights generalise to pages with no semantic markup. If no page is labelled, the weights come from the priors.
    """
    article_text = coalesce(
        *([] if article_col is None else [article_col]), lit("")
    ).alias("article")
    fraction = max_pages / max(pages.count(), 1)
    candidates_df = pages.select(
        deterministic_uniform("page_id", seed).alias("draw"), "html", article_text
    ).filter(col("draw") < fraction)
    cutoff_row = (
        candidates_df.select("draw").orderBy("draw").offset(max_pages).limit(1).first()
    )
    sample_df = (
        candidates_df.filter(col("draw") < cutoff_row[0])
        if cutoff_row
        else candidates_df
    )

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        batch_counts = Counter()
        for html, text in zip(
            iter_decoded_texts(batch["html"]),
            iter_decoded_texts(batch["article"]),
            strict=True,
        ):
            page = Page(html)
            if labels := page.labels(text):
                is_scored = [
                    token.text is None or token.n_words > 0 for token in page.tokens
                ]
                for use_hints in (True, False):
                    batch_counts.update(
                        itertools.compress(
                            zip(labels, page.kinds(use_hints), strict=True), is_scored
                        )
                    )
        for (is_inside, features), count in batch_counts.items():
            counts[int(is_inside), *features] += count

    n_outside, n_inside = aggregate_array(
        sample_df, update_counts, (2, *_FEATURE_CARDINALITIES)
    )
    weights = (n_inside + _PRIOR_TOKENS * _prior_probabilities()) / (
        n_inside + n_outside + _PRIOR_TOKENS
    )
    weights[..., 0] = -_TAG_COST * (1 - weights[..., 0])
    return {features: float(weight) for features, weight in np.ndenumerate(weights)}


def extract_main_text(pages: DataFrame, weights: dict[tuple, float]) -> DataFrame:
    """Add or replace a `text` column with the article extracted from each row's full `html`.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines. Menus,
    headers, footers, sidebars, notices, adverts, forms and user comments are removed. The text is empty if `html` is
    null or has no article. Ties go to the earliest span. Other columns pass through unchanged, including nulls.
    Rows are not deduplicated, and empty input returns an empty DataFrame.
    """

    def extract_articles(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html).article(weights) for html in iter_decoded_texts(htmls)],
            pa.string(),
        )

    return pages.withColumn("text", arrow_udf(extract_articles, "string")("html"))


def _select_article_marker(text_tokens: Sequence[Token]) -> int:
    """Return the most explicit marker whose elements contain over 20% of the non-link words, or 0 if there is none.

    An <article> element also qualifies if it contains a headline.
    """
    non_link_tokens = [token for token in text_tokens if not token.element.in_link]
    total_words = sum(token.n_words for token in non_link_tokens)
    for marker in (ARTICLE_MARK, NAMED_MARK, MAIN_MARK):
        marked_tokens = [
            token for token in non_link_tokens if token.element.marks & marker
        ]
        has_headline = marker == ARTICLE_MARK and any(map(_is_headline, marked_tokens))
        if (
            has_headline
            or 5 * sum(token.n_words for token in marked_tokens) > total_words
        ):
            return marker
    return 0


def _is_headline(token: Token) -> bool:
    return token.element.block.name == "h1" and not token.element.in_link


def _prior_probabilities() -> np.ndarray:
    """Return the prior probability that a token is inside the article, for each feature combination."""
    priors = np.full(_FEATURE_CARDINALITIES, 0.002)
    priors[[_MARKED, _MARKED_FURNITURE]] = 0.995
    priors[_PLAIN, :, 0] = 0.1, 0.2, 0.4, 0.7, 0.9
    priors[_PLAIN, :, 1] = 0.1, 0.02, 0.05, 0.2, 0.5
    priors[_PLAIN, [_TAG_INDEX[name] for name in _PROSE_TAGS], 0] = 0.95
    return priors
