"""Tests that URL filtering has no false positives or false negatives. All URLs are synthetic."""

import hashlib
import re

import duckdb
import pyarrow as pa
import pytest

from imagelens.llm import queries
from imagelens.llm.bloom_cascade import build_cascade, estimate_cascade_bytes
from imagelens.llm.url_filter import UrlRule, build_keyword_blocklist, classify_urls
from imagelens.sources.tables import create_literal_df
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import get_query_plan

BLOCKLIST = [
    "bad.test",
    "bad.test",
    " HTTP://Mixed.test/Shop/ ",
    "deep.sub.ok.test",
    "example.net",
    None,
    "",
]

CASES = {
    "http://a.example.net/en/1?q=/x": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        "example.net",
    ),
    "http://EXAMPLE.net/EN/": ("example.net", "/EN/", "net/", "block", "example.net"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block", None),
    "http://other.net?x=/": ("other.net", "", None, "allow", None),
    "https://www.example.com/de/#top": (
        "www.example.com",
        "/de/",
        "example.com/de/",
        "block",
        None,
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow", None),
    "https://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow", None),
    "https://Éx.internet/\n": ("Éx.internet", "/\n", None, "allow", None),
    "https://a.b.c.d.e.bad.test/x": (
        "a.b.c.d.e.bad.test",
        "/x",
        None,
        "block",
        "bad.test",
    ),
    "https://me@bad.test.:8080": ("me@bad.test.:8080", "", None, "block", "bad.test"),
    "https://notbad.test/bad.test": ("notbad.test", "/bad.test", None, "allow", None),
    "https://m.mixed.test/Shop/a/b": (
        "m.mixed.test",
        "/Shop/a/b",
        None,
        "block",
        "mixed.test/Shop",
    ),
    "https://mixed.test/Shopping": ("mixed.test", "/Shopping", None, "allow", None),
    "https://sub.ok.test/": ("sub.ok.test", "/", None, "allow", None),
    f"https://bad.test{'/x' * 50_000}": (
        "bad.test",
        "/x" * 50_000,
        None,
        "block",
        "bad.test",
    ),
    **dict.fromkeys([None, "", "bad.test/x", "://"], ("", "", None, "allow", None)),
}


def make_blocklist_df(spark, entries):
    return create_literal_df(spark, [[entry] for entry in entries], "entry string")


@pytest.mark.parametrize(
    "options",
    [{}, {"error_rate": 0.6}, {"max_bytes": 0}],
    ids=["usual", "loose", "joined"],
)
def test_rules_take_precedence_over_blocklist(spark, options):
    rows = [*enumerate(CASES), (0, next(iter(CASES)))]
    pages = add_conflicting_columns(table(spark, "pages", rows))
    actual = classify_urls(
        pages, make_blocklist_df(spark, BLOCKLIST), queries.URL_RULES, **options
    )
    assert sorted(actual.collect(), key=lambda row: row.page_id) == [
        (page_id, *CASES[url]) for page_id, url in sorted(rows)
    ]


def test_bloom_cascade_is_exact_for_known_keys_and_within_size_estimate(spark):
    keys = spark.range(0, 6000, 1, 2).selectExpr(
        "id % 3 = 0 AS listed", "unhex(md5(string(id))) AS key"
    )
    cascade = build_cascade(keys.filter("listed"), keys.filter("NOT listed"), 1 / 16)
    hashes = pa.array([hashlib.md5(str(i).encode()).digest() for i in range(6000)])
    assert cascade.contains(hashes).tolist() == [i % 3 == 0 for i in range(6000)]
    assert len(cascade.levels) >= 4
    assert (
        sum(level.n_bytes for level in cascade.levels)
        <= estimate_cascade_bytes(2000, 4000, 1 / 16)
        < 3 * 2000
    )


def test_handles_tied_rules_empty_blocklist_and_empty_input(spark):
    pages = table(spark, "pages", [(None, "http://a.b.test/cd")])
    rules = [UrlRule("block", "b.test", "/cd"), UrlRule("allow", "a.b.test", "/")]
    assert classify_urls(pages, make_blocklist_df(spark, []), rules).first()[3:5] == (
        "b.test/cd",
        "block",
    )
    assert (
        classify_urls(pages.limit(0), make_blocklist_df(spark, BLOCKLIST)).collect()
        == []
    )


def test_keyword_blocklist_matches_whole_words_only(spark):
    hosts = ["best-casino.test", "ads1.news.test:80", "roads.test", "adultery.test"]
    pages = table(spark, "pages", [(0, f"http://{host}/spam") for host in hosts])
    assert sorted(row.entry for row in build_keyword_blocklist(pages).collect()) == [
        "ads1.news.test",
        "best-casino.test",
    ]


def test_sample_verdicts_match_duckdb_without_joins_or_shuffles(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        assert sorted(verdicts.collect()) == sorted(
            connection.sql(queries.URL_VERDICTS_SQL).fetchall()
        )
    assert verdicts.filter("rule IS NULL AND verdict = 'block'").count() > 0
    assert not re.search("Join|Exchange", get_query_plan(verdicts))
