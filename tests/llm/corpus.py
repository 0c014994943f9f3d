"""Small synthetic corpora for the tests. Malformed and low-quality texts are intentional."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "ea", "nd", "ou"],
    "de": ["sch", "ung", "keit", "ü", "ß", "pf", "ei", "tz"],
    "ru": ["по", "ст", "ни", "ов", "ка", "ж", "ы", "ль"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !?",
    "no break   em\x00nul \x1f 😀 İ É\u0085 　\n\n  x's 'll",
    "a <|endoftext|> b<|endoftext|>",
    "x" * 5_000 + " " + "x" * 4_999 + "y",
    "echo " * 300,
]

#: Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "row",
    "size",
    "node",
    "score",
    "rank",
    "kept",
    "weight",
    "step",
    "found",
    "a.b",
]

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text into words as the operators do: whitespace splitting and lowercasing are ASCII-only."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts: list[str | None], first_id: int = 0, **fields) -> list[dict]:
    return [
        make_document(doc_id, text, **fields)
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows with edge-case texts, null fields, a very long text, null/extreme/duplicate IDs and a duplicate row."""
    rng = random.Random(99)
    ids = [None, None, -(2**63), 2**63 - 1, 9_000, 9_000]
    return [
        *make_documents(
            [*EDGE_CASE_TEXTS, generate_text(rng, 30_000)], -100, lang=None, source=None
        ),
        *[make_document(doc_id, generate_text(rng, 60)) for doc_id in ids],
        *[make_document(9_001, generate_text(rng, 60))] * 2,
    ]


def table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, _SCHEMA)


def create_documents_df(
    spark: SparkSession, rows: list[dict], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table(rows))
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
