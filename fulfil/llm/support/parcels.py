"""Shuffle token-level data as compressed messages.

One Spark row per token would take several times the size of the text. Instead, a message is a
single row with all of a task's data for one ``shard``: a list of integer columns, each downcast to
the width it needs, split into byte planes and compressed. The ``tag`` is defined by the sender.
Spark shuffles and groups the messages.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fulfil.llm.support.arrays import hash_bucket

SHARD_MESSAGE_SCHEMA = "shard long, tag long, payload array<binary>"
DecodedMessage = tuple[int, int, list[np.ndarray]]

_ENTRIES_PER_HUB_BATCH = 1 << 20


def _compress_column(column: np.ndarray) -> bytes:
    if column.min(initial=0) >= 0:
        column = column.astype(np.min_scalar_type(column.max(initial=0)))
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    # Flush a block after each byte plane so that it is entropy-coded separately.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([column.dtype.str.encode(), *blocks, compressor.flush()])


def _decompress_column(data: bytes) -> np.ndarray:
    dtype = np.dtype(data[:3].decode())
    planes = np.frombuffer(zstandard.decompress(data[3:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).reshape(-1).astype(np.int64)


def _build_message_batch(
    shards: Sequence[int], tag: int, payloads: list[list[bytes]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int64()),
            "tag": pa.array([tag] * len(shards), pa.int64()),
            "payload": pa.array(payloads, pa.list_(pa.binary())),
        }
    )


def encode_message(shard: int, tag: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode a single message. Its columns may differ in length."""
    return _build_message_batch(
        [shard], tag, [[_compress_column(column) for column in columns]]
    )


def deal(shards: np.ndarray, tag: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Partition the columns into one message per shard, preserving order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    payloads = [
        [_compress_column(column[order[start:stop]]) for column in columns]
        for start, stop in pairwise([*starts, len(order)])
    ]
    return _build_message_batch(shards[order[starts]], tag, payloads)


def messages_to_table(messages: Iterable[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(
        [_build_message_batch([], 0, []), *messages]
    ).combine_chunks()


def opened(rows: pa.Table | pa.RecordBatch) -> Iterator[DecodedMessage]:
    """Lazily decode each message into its shard, tag and int64 columns."""
    for shard, tag, payload in zip(rows["shard"], rows["tag"], rows["payload"]):
        yield shard.as_py(), tag.as_py(), [
            _decompress_column(column) for column in payload.as_py()
        ]


def decode_message_stream(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[DecodedMessage]:
    return chain.from_iterable(map(opened, batches))


def concat_columns(chunks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks)]


def batch_messages(
    messages: Iterable[DecodedMessage], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate message columns into batches of at least ``min_rows`` (except the last batch)."""
    buffer, num_rows = [], 0
    for _, _, columns in messages:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= min_rows:
            batch = concat_columns(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        last_batch, buffer = concat_columns(buffer), []
        yield last_batch


def concat_messages(messages: pa.Table) -> list[np.ndarray]:
    """Decode all messages and concatenate their columns."""
    return concat_columns(columns for _, _, columns in opened(messages))


def _forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, tag), messages in groupby(decode_message_stream(batches), itemgetter(0, 1)):
        for shards, *columns in batch_messages(messages, _ENTRIES_PER_HUB_BATCH):
            yield deal(shards, tag, *columns)


class ShardRouter:
    """Routes messages to shards. Call ``deal`` in tasks, then ``deliver`` on their output.

    With more than ``max_fan_out`` shards, each message would hold only a few entries. A two-stage
    shuffle then rebatches them through about ``sqrt(num_shards)`` intermediate partitions (hubs).
    """

    def __init__(self, num_shards: int, max_fan_out: int):
        self._hubs = math.isqrt(num_shards) if num_shards > max_fan_out else 0

    def deal(
        self, shards: np.ndarray, tag: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        if self._hubs:
            return deal(hash_bucket(shards, self._hubs), tag, shards, *columns)
        return deal(shards, tag, *columns)

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        if not self._hubs:
            return messages_df
        rebalanced_df = messages_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "tag"
        )
        return rebalanced_df.mapInArrow(_forward, SHARD_MESSAGE_SCHEMA)


def apply_per_shard(
    rows: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = SHARD_MESSAGE_SCHEMA,
) -> DataFrame:
    """Group by shard and call ``func`` with each shard's ID and rows."""
    return rows.groupBy("shard").applyInArrow(
        lambda key, table: func(key[0].as_py(), table), schema
    )


def apply_per_cogrouped_shard(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str = SHARD_MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup by shard and call ``func`` with each shard's ID and its rows from both sides."""
    cogrouped = left.groupBy("shard").cogroup(right.groupBy("shard"))
    return cogrouped.applyInArrow(lambda key, a, b: func(key[0].as_py(), a, b), schema)
