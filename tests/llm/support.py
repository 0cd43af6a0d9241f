"""Helpers that build small document DataFrames for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import EDGE_CASE_TEXTS
from tests.support import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"row both _costly block slot word ids node bucket digest hashes component item bin group length offset".split(),
    *"spans changed kept score statistics tokens trusted signatures host key tie copy cohort quality".split(),
    "a.b",
    "with space",
)

_COMMON_WORDS = "the of and a is to in was".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, (dict(zip(DOCUMENT_SCHEMA, row)) for row in rows)
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("theirs").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_edge_case_documents(texts: Sequence[str | None] = ()) -> list[tuple]:
    """Return ``texts`` and the edge-case texts with sparse IDs, plus a duplicate row, a duplicate ID and a null ID."""
    rows = [(7 * n - 20, text) for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [
        *rows,
        rows[-4],
        (rows[0][0], "another text under a known id"),
        (None, "a text without an id"),
    ]


def prose(draw: random.Random, word_count: int, line_words: int = 30) -> str:
    """Generate sentences that mix synthetic words with common stop words."""

    def generate_word() -> str:
        syllables = draw.choices(
            "an ble de en ing ka lo mi or re st tion".split(), k=draw.randint(2, 4)
        )
        return draw.choice(_COMMON_WORDS) if draw.random() < 0.3 else "".join(syllables)

    words = [generate_word() for _ in range(word_count)]
    lines = (
        " ".join(words[i : i + line_words]) for i in range(0, word_count, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def junk(draw: random.Random, word_count: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(draw, word_count).split()
    return draw.choice(
        [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    )


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in draw.sample(range(len(words)), num_edits):
        words[i] = f"changed{draw.randrange(10**6)}"
    return " ".join(words)


def to_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, for comparisons that ignore order but count duplicates."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
