"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kind",
    "start",
    "end",
    "key",
    "size",
    "row",
    "mask",
    "found",
    "value",
    "a.b",
)

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "ea", "ou", "sh"],
    "de": ["sch", "ung", "keit", "ü", "ein", "tz", "ach", "ß"],
    "ru": ["пр", "ов", "ст", "ни", "ка", "ли", "жи", "да"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def edge_case_texts(long_text_words: int = 30_000) -> list[str | None]:
    """Return null, empty, blank, single-word, duplicate, very long and irregularly spaced texts."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        *(None, "", " \t\n", "word", "12 34 !!", duplicate_text, duplicate_text),
        generate_text(rng, long_text_words),
        "x" * 20_000,
        "ÄÖ é ñ \x0b😀 Mixed\x0cCASE\r\n" * 9,
        "again " * 200,
    ]


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list | None = None,
    **columns: list,
) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
