"""Test corpus builders. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
TURNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}

# Names that collide with the operators' internal columns, plus one containing a dot.
CONFLICTING_COLUMNS = """a.b block clean_text component_id container content digest document fault fingerprint
    group head host kept key keys leaf leaks length line lines part path payload piece place places
    point position ranks score segments serial shard site size slot spans start terms total tree
    values verdict words _salt""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a single line of sentences from random syllables."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def document(
    doc_id: int | None, text: str | None, source: str | None = "a", lang="en"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def numbered(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents() -> list[dict]:
    """Return rows with nulls in every column, blank and long texts, and duplicate texts, rows and IDs."""
    return [
        document(1, None, None, None),
        document(2, ""),
        document(3, " \t\n\r\n\x0b\x0c"),
        document(4, "Été\u00a0😀 straße\u2003ÀB İ\x00x\u2028y \x85z"),
        document(5, "\n".join(generate_text(seed, 600) for seed in range(100, 200))),
        document(6, "a" * 200_000 + " " + "7" * 100_000),
        document(7, generate_text(1)),
        document(7, generate_text(1)),
        document(7, generate_text(2)),
        document(-(2**63), generate_text(3)),
        document(2**63 - 1, generate_text(3), "b"),
        document(None, generate_text(4)),
        document(None, generate_text(4), "b"),
        document(None, generate_text(1)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[dict], clashing: bool = False
) -> DataFrame:
    df = table(spark, DOCUMENTS, rows)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def add_conflicting_keys(rows: Iterable[dict]) -> list[dict]:
    return [row | {name: name for name in CONFLICTING_COLUMNS} for row in rows]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "conversations"):
            connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return pa.table(connection.sql(sql))
