"""Synthetic documents for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ren sut pe dra vo nil tas ö ég".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(2, len(VOCABULARY) + 2)]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "n key kept count words position shard first class_id content template ids start file "
    "perplexity score size side tile item_id terms"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "x",
    "\x00",
    "😀 𐀀 ▁ é",
    "a" * 5000,
    "one two " * 20_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(rng.choices(VOCABULARY, _FREQUENCIES, k=length))
        sentences.append(sentence.capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Build a documents DataFrame (IDs from 0 by default) with extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
    }
    extras = {
        name: pa.array(["extra"] * len(texts), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extras)).coalesce(2)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
