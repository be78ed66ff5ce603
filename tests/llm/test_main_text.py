"""Test that main text extraction returns the full article without boilerplate. The pages are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from imagelens.llm import queries
from imagelens.llm.documents import read_text_table
from imagelens.llm.main_text import (
    Page,
    find_max_score_span,
    extract_main_text,
    fit_token_weights,
)
from imagelens.sources.tables import create_literal_df
from tests.llm.corpus import prose, table, add_conflicting_columns
from tests.support import read_rows

TITLE = prose(0, 6)
FIRST = prose(1, 70)
SECOND = prose(2, 45)
NOISE = prose(3, 90)
BODY_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{TITLE}\n{FIRST}\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a></li>' for word in prose(4, 8).split())
    + "</ul>"
)
COMMENTS_HTML = (
    f"<div><div><a href=/u>reader</a><span>today</span></div><div>{prose(5, 9)}</div></div>"
    * 3
)

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<section id=comments><article><p>{NOISE * 3}</p></article></section></main><aside><p>{NOISE}</p></aside>",
    "named": f"<body class='sidebar-left'><div class=cookieNotice><p>{NOISE}</p></div><div class='post has-comments'>"
    f"{BODY_HTML}</div><div class='comment-list'><p>{NOISE}</p></div><div role=contentinfo>{NOISE}</div>",
    "unnamed": f"<div><div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div>{COMMENTS_HTML}</div><div>{LINKS_HTML}<span>2020</span>",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><div class=share>{LINKS_HTML}</div><p>{FIRST}"
    f"<div class='ad-slot'>{NOISE}</div><form><label>{NOISE}<input></form><p hidden>{NOISE}<p>{SECOND}"
    f"<footer>{NOISE}</footer></article>",
    "beside the article": f"<div><p>{NOISE}</p></div><article>{BODY_HTML}</article><div><p>{NOISE}</p></div>",
    "inside a form": f"<form id=all><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div><footer>{prose(6, 10)}</footer></form>",
    "scripted": f"<TITLE>{NOISE}</TITLE><script>let s = '<p>{NOISE}</p>';</script><style>p > b {{}}</style>"
    f"<!-- <p>{NOISE}</p> --><ARTICLE data-x='a>b'>{BODY_HTML}<script>never closed <p>{NOISE}",
}


@pytest.fixture(scope="module", params=["learnt", "prior"])
def weights(request, spark, sample_dir):
    pages = read_text_table(spark, sample_dir, "pages")
    return fit_token_weights(
        pages if request.param == "learnt" else pages.limit(0), max_pages=200
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_score_span_matches_brute_force(scores):
    start, stop = find_max_score_span(scores)
    spans = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[start:stop]) == max(
        sum(scores[left:right]) for left, right in spans
    )


def test_max_score_span_returns_first_span_on_tie():
    assert find_max_score_span([2, -9, 2]) == (0, 1)


def test_word_weights_are_positive_and_tag_weights_negative(weights):
    assert all(
        (weight < 0) == (token_type[-1] == 0) and weight != 0
        for token_type, weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(weights, layout):
    assert Page(LAYOUTS[layout]).article(weights) == ARTICLE_TEXT


def test_decodes_entities_and_breaks_lines_at_block_elements(weights):
    page = """<article><h1> One </h1><p>a<b>b</b> <i>c</i>\n\t d &amp;lt; &#233;&#x1F600; 1 < 2</p><p> </p>
        <ul><li><a href=/x>link</a><li>item</ul><table><tr><td>x<td>y</table>line<br>end</article>"""
    assert (
        Page(page).article(weights)
        == "One\nab c d &lt; é😀 1 < 2\nlink\nitem\nx\ny\nline\nend"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a <li> </a> <a> <td> <tr> </div> <nav> <b> </b> > ' = &# x <!-- <".split()
        )
    )
)
def test_malformed_html_returns_stripped_text(weights, fragments):
    text = Page("".join(fragments)).article(weights)
    assert text == text.strip()


def test_labeled_text_overrides_markup_heuristics(spark):
    def make_page_row(seed: int) -> tuple:
        lines = [prose(seed + i, 3) for i in range(6)]
        return (
            seed,
            f"<div><p>{prose(seed, 40)}</p></div><ul><li>{'</li><li>'.join(lines)}</li></ul>",
            "\n".join(lines),
        )

    labeled_pages = create_literal_df(
        spark,
        list(map(make_page_row, range(200))),
        "page_id bigint, html string, known string",
    )
    _, held_out_html, expected_text = make_page_row(999)
    assert (
        Page(held_out_html).article(fit_token_weights(labeled_pages, "known"))
        == expected_text
    )
    assert (
        Page(held_out_html).article(fit_token_weights(labeled_pages)) != expected_text
    )


def test_handles_edge_case_pages(spark, weights):
    long_text = prose(7, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>", ""),
        ("just words", "just words"),
        ("just words", "just words"),
        (
            f"{'<div>' * 20_000}<p>{long_text}&#{'1' * 5000};{'<a ' * 20_000}",
            f"{long_text}�",
        ),
    ]
    pages = add_conflicting_columns(
        table(spark, "pages", [(None, None, page) for page, _ in cases])
    ).selectExpr("*", "1 AS text")
    assert [row.text for row in extract_main_text(pages, weights).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(pages.limit(0), fit_token_weights(pages)).collect() == []


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        blocks = re.split(
            "<[^>]*>",
            re.search("(?s)<article>(.*)</article>", row["html"])[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return row["page_id"], row["url"], text, len(text)

    pages = read_rows(sample_dir, "pages")
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, pages)
    )
