"""Synthetic test data: generated text in artificial languages and edge-case rows."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ung keit lich ber ver zu pf tz ach ge ü ö ä".split(),
    "fr": "eau oi que ment elle aux é è ê ç ier ai tre vi".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "Ünï 你好 🙂\u00a0e\u0301 İ",
    *["same twice"] * 2,
]

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score label node digest keys host declared ids rank start length value plain found vector "
    "formatted listed_key identity row count"
).split()


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    rng = Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and extra conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def values(df: DataFrame, column) -> list:
    """Collect the value of ``column`` for each document, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
