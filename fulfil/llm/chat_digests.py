"""Digests of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fulfil.llm.chat_format import loss_texts, parse_turns
from fulfil.llm.support.words import text_blocks

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        for name, hasher in hashers.items():
            hasher.update(segment[name].encode())
        for name in totals:
            totals[name] += segment[name]
    digests = {f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **totals, **digests}


def _digest_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for block in text_blocks(batches, column="turns")
        for row in block.to_pylist()
    )
    digests = (
        _digest(*conversation) for conversation in groupby(rows, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from ``format_conversations`` output.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated, and ``loss_sha256``
    covers the unescaped text in the loss spans. SHA-256 is sequential, so a conversation's segments
    are streamed in order rather than collected in memory.
    """
    parsed = segments.select(
        F.col("conv_id").cast("long"),
        "segment",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length("formatted").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    with_counts = parsed.withColumns(
        {
            "n_turns": F.size("turns"),
            "turns": F.array_join(serialized_turns, ""),
            "loss_chars": F.length("loss"),
        }
    )
    sorted_segments = with_counts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(_digest_sorted, from_arrow_schema(_DIGEST_SCHEMA))
