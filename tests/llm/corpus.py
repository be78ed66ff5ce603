"""Helpers for building small text tables. All words, pages and addresses are synthetic test data."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from imagelens.llm.documents import SCHEMAS
from imagelens.sources.tables import create_literal_df

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo mi ra ro shi su yo wa".split(),
    "bb": "ber gen sch lich ung ach ein ver keit zu pf ö ü st".split(),
    "cc": "eau oi ou que ré ment aux ier elle ç è vi pa tre".split(),
}

# Null, empty, blank, no letters, a single word, unusual whitespace, and non-BMP Unicode characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "12 345 !!",
    "kaki",
    "ka ki ku\x1fta\x00to",
    "😀 𝒜 漢字 ÉİSS",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "size",
    "row",
    "draw",
    "fingerprint",
    "keys",
    "words",
    "host",
    "_salt",
    "a.b",
]


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(("", "", "", "", "", ",", ".")) for word in words)


def junk(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate low-quality text with symbol noise, all caps, menu-style pipe separators or repeated words."""
    words = prose(seed, n_words, lang).split()
    return [
        " ".join(word + "#$%&*"[i % 5] * 3 for i, word in enumerate(words)),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: n_words // 20] for _ in range(20)),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame with the named text table's schema, padding missing trailing columns with nulls."""
    n_columns = SCHEMAS[name].count(",") + 1
    return create_literal_df(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in rows], SCHEMAS[name]
    ).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, "documents", list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
