"""Helpers for reading inputs, materializing intermediate tables and checking sizes."""

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfil.sources.bucketed import read_bucketed, write_bucketed
from fulfil.sources.files import read_table, write_table
from fulfil.sources.storage import Location, allocate_folder

MAX_BROADCAST_ROWS = 500_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(Location(spark, str(data_dir)) / f"{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def coalesce_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    Also lowers the session's Arrow batch size unless it is already configured. With Spark's
    default, text batches would use hundreds of megabytes of off-heap memory per executor.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, "10m")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coalesce_empty("text").alias("text"),
    )


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def num_partitions_for(total: int, partition_size: int) -> int:
    return max(1, math.ceil(total / partition_size))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, target: Location) -> DataFrame:
    """Write a table and delete its shuffle files without waiting for garbage collection.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return write_table(df, target)


def materialize_bucketed(
    df: DataFrame, target: Location, *keys: str, shuffle: bool = True
) -> DataFrame:
    """Materialize with ``write_bucketed`` so that grouping by ``keys`` needs no shuffle."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        write_bucketed(df, target, *keys, shuffle=shuffle)
    return read_bucketed(target, *keys)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result in the shared folder so its upstream scratch tables can be deleted."""
    return materialize(df, allocate_folder(df.sparkSession, purpose))


def join_group_summary(
    rows: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    scratch: Location,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-group aggregates, allowing for skewed join keys.

    The aggregate is materialized first because Spark's skew join optimization only splits a hot
    key across tasks when both sides of the join come directly from a shuffle.
    """
    return rows.join(materialize(agg_df, scratch.fresh("summary")), list(keys), how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if a materialized table is within ``max_rows``. Rows must be narrow."""
    return F.broadcast(df) if df.count() <= max_rows else df


def exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in the materialized ``excluded_df``."""
    ids = broadcast_if_small(excluded_df.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti").filter(
        "doc_id IS NOT NULL"
    )
