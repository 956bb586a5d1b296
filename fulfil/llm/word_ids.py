"""Encode texts as word ids using a sharded vocabulary of any size, without broadcasting it.

Texts are split into blocks. Each block looks up the 64-bit hashes of its distinct words in the
vocabulary shards, so a frequent word is shuffled only once per block. The blocks themselves are
stored in a bucketed table and never shuffled; the lookup results are shuffled to their buckets.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support import parcels
from fulfil.llm.support.arrays import append_to_runs, hash_bucket
from fulfil.llm.support.parcels import ShardRouter
from fulfil.llm.support.tables import materialize, materialize_bucketed, select_texts
from fulfil.llm.support.words import split_words, text_blocks
from fulfil.primitives.sequences import add_sequence_numbers
from fulfil.sources.storage import Location

END_OF_TEXT = 0
UNKNOWN_ID = 0
BLOCK_BYTES = 11 << 20
_BLOCK_SENTINEL = -1


class TokenBlock(NamedTuple):
    """A block of tokenized documents.

    Document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, including its trailing end-of-text token.
    """

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray


def _with_block_id(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.append_column("block", pa.array([block_id] * len(rows), pa.int64()))


def _count_words(rows: pa.Table) -> pa.Table:
    shard = rows["shard"][0].as_py()
    hashes, _, _, counts = parcels.concat_messages(rows)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    totals = np.zeros(len(unique_hashes), np.int64)
    np.add.at(totals, inverse, counts)
    return pa.table(
        {
            "shard": np.full(len(unique_hashes), shard),
            "word": unique_hashes,
            "n": totals,
        }
    )


class SplitTexts:
    """Texts grouped into blocks, ASCII-lowercased and split into words on ASCII whitespace.

    The blocks are materialized under ``scratch``. The vocabulary has ``num_shards`` shards, each
    with ``num_replicas`` replicas so that lookups scale with the volume of text.
    """

    def __init__(
        self,
        docs: DataFrame,
        num_shards: int,
        num_replicas: int,
        router: ShardRouter,
        scratch: Location,
    ):
        def split_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for block_id, rows in enumerate(
                text_blocks(batches, BLOCK_BYTES), partition_id << 24
            ):
                words = split_words(pc.ascii_lower(rows["text"]))
                hashes = np.append(words.hashes(), END_OF_TEXT)
                codes, offsets = append_to_runs(
                    words.codes, words.offsets, len(hashes) - 1
                )
                null_mask = np.asarray(rows["doc_id"].is_null()).astype(np.uint8)
                block = TokenBlock(
                    rows["doc_id"].fill_null(0).to_numpy(), null_mask, offsets, codes
                )
                yield _with_block_id(
                    block_id, parcels.encode_message(_BLOCK_SENTINEL, block_id, *block)
                )
                reply_to = np.full(len(hashes), block_id), np.arange(len(hashes))
                shard_ids = hash_bucket(hashes, num_shards)
                requests = router.deal(
                    shard_ids,
                    partition_id % num_replicas,
                    hashes,
                    *reply_to,
                    np.bincount(codes),
                )
                yield _with_block_id(block_id, requests)

        messages = select_texts(docs).mapInArrow(
            split_partition, f"{parcels.SHARD_MESSAGE_SCHEMA}, block long"
        )
        bucketed = materialize_bucketed(
            messages, scratch / "blocks", "block", shuffle=False
        )
        self._blocks = bucketed.filter(F.col("shard") == _BLOCK_SENTINEL)
        self._words = router.deliver(
            bucketed.filter(F.col("shard") != _BLOCK_SENTINEL).drop("block")
        )
        self._copies = num_replicas
        self._route = router
        self._scratch = scratch

    def vocabulary(self) -> DataFrame:
        """Build the vocabulary: ``shard``, ``word``, count ``n`` and ``id`` (1 is the most frequent)."""
        if self._copies > 1:
            raise ValueError(
                "words can be counted only with a single copy of each shard"
            )
        # Bucket the words by shard so that ``with_ids`` can reuse the partitioning.
        self._words = materialize_bucketed(
            self._words, self._scratch / "words", "shard", "tag"
        )
        by_shard = self._words.groupBy("shard", "tag")
        counts = by_shard.applyInArrow(_count_words, "shard long, word long, n long")
        counts = materialize(counts, self._scratch / "word-counts").withColumn(
            "rarity", -F.col("n")
        )
        ranked = add_sequence_numbers(counts, ["rarity", "word"])
        return ranked.select("shard", "word", "n", F.col("sequence_no").alias("id"))

    def with_ids(self, vocabulary: DataFrame) -> DataFrame:
        """Map words to ids and return one message per ``TokenBlock``, with the block id as ``shard``."""

        def encode_block(block_messages: pa.Table, responses: pa.Table) -> pa.Table:
            _, block_id, columns = next(parcels.opened(block_messages))
            block, (codes, word_ids) = TokenBlock(*columns), parcels.concat_messages(
                responses
            )
            code_to_id = np.empty_like(word_ids)
            code_to_id[codes] = word_ids
            block = block._replace(ids=code_to_id[block.ids])
            return parcels.messages_to_table(
                [parcels.encode_message(block_id, 0, *block)]
            )

        responses = materialize(
            self._look_up(vocabulary), self._scratch / "word-ids"
        ).groupBy("shard")
        cogrouped = self._blocks.groupBy("block").cogroup(responses)
        return cogrouped.applyInArrow(encode_block, parcels.SHARD_MESSAGE_SCHEMA)

    def _look_up(self, vocabulary: DataFrame) -> DataFrame:
        router = self._route

        def look_up_ids(requests: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(requests):
                return parcels.messages_to_table([])
            entries = entries.sort_by("word")
            vocab_hashes = np.append(entries["word"].to_numpy(), np.iinfo(np.int64).max)
            vocab_ids = np.append(entries["id"].to_numpy(), UNKNOWN_ID)
            hashes, block_ids, codes, _ = parcels.concat_messages(requests)
            indices = np.searchsorted(vocab_hashes, hashes)
            word_ids = np.where(
                vocab_hashes[indices] == hashes, vocab_ids[indices], UNKNOWN_ID
            )
            return parcels.messages_to_table(
                [router.deal(block_ids, 0, codes, word_ids)]
            )

        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self._copies - 1))
        ).alias("tag")
        replicas = vocabulary.select("shard", "word", "id", replica_id).groupBy(
            "shard", "tag"
        )
        requests = self._words.groupBy("shard", "tag")
        return router.deliver(
            requests.cogroup(replicas).applyInArrow(
                look_up_ids, parcels.SHARD_MESSAGE_SCHEMA
            )
        )
