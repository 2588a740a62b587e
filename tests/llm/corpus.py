"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Document

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh",
    "de": "ch en ei ge sch ung keit ä ü tz pf lich",
    "nl": "ch en ei ge sch ij oo aa ui lijk tje",
    "fr": "é è ou eau ment oi ai que elle eux ç",
    "es": "ción ñ ado mente ue ll rr ja os as í",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "\x00",
    "1234 5678",
    "İÉ ß  😀 漢字",
    "a" * 700,
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` words from random syllables of the given language."""
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def add_edge_case_rows(docs: Sequence[Document]) -> list[Document]:
    """Append each edge-case text twice, duplicate rows, an ID with two texts, null IDs and the min/max int64 IDs."""
    edge_cases = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    (first_id, first), (_, second), (_, third), (_, fourth) = docs[:4]
    conflicting_rows = [
        (first_id, first),
        (first_id, second),
        (None, third),
        (None, None),
    ]
    return [
        *docs,
        *edge_cases,
        *conflicting_rows,
        (-(2**63), fourth),
        (2**63 - 1, fourth),
    ]


def documents(
    spark: SparkSession, docs: Sequence[Document], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame, filling ``extra_columns`` with ``"theirs"`` to test column name collisions."""
    columns = {"doc_id": pa.array([doc_id for doc_id, _ in docs], "int64")}
    columns["text"] = pa.array([text for _, text in docs], "string")
    columns |= {
        name: pa.array(["theirs"] * len(docs), "string") for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
