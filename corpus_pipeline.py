"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. The filtering stages return the retained rows with all their
columns. They treat null text as empty, accept empty input, and drop rows with a null ``doc_id``,
because filter results are keyed by that column.
"""

from pyspark.sql import DataFrame, SparkSession

from fulfil.llm import sentence_pieces
from fulfil.llm.decontamination import find_leaks
from fulfil.llm.near_duplicates import near_duplicate_classes
from fulfil.llm.quality import classify_quality
from fulfil.llm.queries import PIECE_MODEL, trusted_ids
from fulfil.llm.support.tables import (
    read_input_table,
    materialize,
    tokenizer_file,
    exclude_docs,
)
from fulfil.sources.storage import allocate_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose likelihood is far below that of the trusted subset."""
    return exclude_docs(
        docs, classify_quality(docs, trusted_ids(spark, sf_dir)).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``."""
    clusters = near_duplicate_classes(docs)
    deduped = exclude_docs(docs, clusters.filter("NOT kept"))
    return (
        deduped
        if clusters.count() == docs.count()
        else deduped.dropDuplicates(["doc_id"])
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_docs(
        docs, find_leaks(docs, read_input_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with digests of the ids and the decoded text."""
    model = sentence_pieces.PieceModel.load(tokenizer_file(PIECE_MODEL))
    return sentence_pieces.round_trip(docs, model)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_input_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = allocate_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
