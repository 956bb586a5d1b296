"""Train and score a full-corpus word n-gram model stored as sharded Elias-Fano tries.

Smoothing is interpolated absolute discounting with Kneser-Ney counts, down to an additively
smoothed unigram model. No words or n-grams are pruned.

N-grams are sharded by the word before the predicted one, so each shard can smooth all orders and
answer a query independently. Scoring routes each n-gram to its shard, where a task memory-maps the
trie and returns one partial sum per document.

A hot key (a word too frequent for one shard) is salted across several shards by the predicted word.
Those shards exchange the totals of its contexts. Because a query may then reach a shard that has
not seen its context, the back-off weight of each salted context is also stored, and applied, on the
shard that scores the previous n-gram. Sharding therefore never changes a score.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm import ngram_shards
from fulfil.llm.ngram_shards import Columns, NgramCounts
from fulfil.llm.support import parcels
from fulfil.llm.support.array_files import ArrayFile, ArrayWriter
from fulfil.llm.support.arrays import (
    hash_bucket,
    offsets_to_run_ids,
    previous_in_runs,
    concat_ranges,
)
from fulfil.llm.support.parcels import SHARD_MESSAGE_SCHEMA, DecodedMessage, ShardRouter
from fulfil.llm.support.tables import (
    broadcast_if_small,
    num_partitions_for,
    materialize,
    materialize_bucketed,
    materialize_result,
    text_bytes,
)
from fulfil.llm.trie_levels import STEPS_PER_DECADE
from fulfil.llm.word_ids import (
    BLOCK_BYTES,
    END_OF_TEXT,
    UNKNOWN_ID,
    TokenBlock,
    SplitTexts,
)
from fulfil.sources.files import read_table
from fulfil.sources.storage import Location, scratch_folder

_TEXT_BYTES_PER_LOOKUP = 32
_QUERIES_PER_TRAVERSAL = 1 << 17
_WHOLE, _SPREAD = 0, 1
_MANIFEST_SCHEMA = "shard long, file string, n_ngrams long"
_DOCUMENT_SCHEMA = (
    "shard long, place long, doc_id long, n_tokens long, n_known long, train_tokens long, "
    "base_score double"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model configuration. ``tokens_per_shard`` sets task memory, at about 200 bytes per token.

    Neither it nor ``max_fan_out`` (see ``ShardRouter``) affects scores.
    """

    order: int = 3
    discount: float = 0.9
    unigram_prior: float = 0.1
    tokens_per_shard: int = 1 << 20
    max_fan_out: int = 8192

    def vocabulary_tasks(self, num_bytes: int) -> int:
        return num_partitions_for(
            num_bytes, self.tokens_per_shard * _TEXT_BYTES_PER_LOOKUP
        )


@dataclass(frozen=True)
class _ModelMetadata(LanguageModelConfig):
    """Model metadata shared with every task.

    Ids are assigned by descending frequency, so counts are run-length encoded: ``counts[i]`` applies
    to the run of ids starting at ``first_ids[i]``. N tokens have fewer than sqrt(2 N) distinct
    counts, which bounds the size of both lists.
    """

    tokens: int = 0
    types: int = 0
    end_id: int = UNKNOWN_ID
    vocabulary_shards: int = 1
    first_ids: tuple[int, ...] = ()
    counts: tuple[int, ...] = ()

    @property
    def shards(self) -> int:
        return num_partitions_for(self.tokens, self.tokens_per_shard)


class _Model:
    """Executor-side training and scoring steps."""

    def __init__(self, metadata: _ModelMetadata, tries_uri: str, router: ShardRouter):
        self._outline = metadata
        self._tries = tries_uri
        self._route = router
        self._first_ids = np.array(metadata.first_ids)
        self._counts = np.array(metadata.counts)
        known_ids = self._first_ids[1:]
        self.first_whole_id = known_ids[self._pieces(known_ids) == 1].min(
            initial=metadata.types + 1
        )

    def _count_of(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._first_ids, ids, "right") - 1]

    def _unigram(self, ids: np.ndarray) -> np.ndarray:
        prior = self._outline.unigram_prior
        metadata = self._outline
        return (self._count_of(ids) + prior) / (
            metadata.tokens + prior * (metadata.types + 1)
        )

    def _pieces(self, ids: np.ndarray) -> np.ndarray:
        return 8 * self._count_of(ids) // self._outline.tokens_per_shard + 1

    def _shard(self, prev_words: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (
            hash_bucket(prev_words, self._outline.shards) + salts
        ) % self._outline.shards

    def _shard_of(self, prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        salts = np.zeros(len(words), np.int64)
        salted_indices = np.flatnonzero(prev_words < self.first_whole_id)
        salts[salted_indices] = hash_bucket(
            words[salted_indices], self._pieces(prev_words[salted_indices])
        )
        return self._shard(prev_words, salts)

    def _charged_before(self, prev_words: np.ndarray) -> np.ndarray:
        """Flag words that end contexts whose back-offs are applied with the previous n-gram."""
        return (prev_words < self.first_whole_id) & (prev_words != self._outline.end_id)

    def _ngrams(self, block: TokenBlock) -> Columns:
        columns = [block.ids]
        for _ in range(self._outline.order - 1):
            columns.append(
                previous_in_runs(columns[-1], block.offsets, self._outline.end_id)
            )
        return [*columns[1:], block.ids]

    def _announce(self, shards: np.ndarray, contexts: Columns) -> pa.RecordBatch:
        """Make spread contexts known to shards, by n-grams with the count 0."""
        words = np.full(len(shards), UNKNOWN_ID)
        counts = np.zeros(len(shards), np.int64)
        return self._route.deal(shards, _SPREAD, *contexts, words, counts)

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, columns in parcels.decode_message_stream(batches):
            yield from self._count_block(TokenBlock(*columns))

    def _count_block(self, block: TokenBlock) -> Iterator[pa.RecordBatch]:
        ngram_counts = ngram_shards.sum_ngram_counts(self._ngrams(block))
        num_salted = np.searchsorted(ngram_counts[0], self.first_whole_id)
        for tag, row_slice in (
            (_SPREAD, slice(num_salted)),
            (_WHOLE, slice(num_salted, None)),
        ):
            *ngrams, counts = (column[row_slice] for column in ngram_counts)
            yield self._route.deal(
                self._shard_of(ngrams[0], ngrams[-1]), tag, *ngrams, counts
            )
        if len(contexts := ngram_counts[:-2]) > 1:
            starts = ngram_shards.run_starts(contexts)
            starts = starts[self._charged_before(contexts[0][starts])]
            contexts = [column[starts] for column in contexts]
            yield self._announce(self._shard_of(contexts[1], contexts[0]), contexts)

    def announce_words(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Register each salted word, and the start of a text, as a context on all of its shards."""
        for batch in batches:
            ids = batch["id"].to_numpy()
            num_salts = self._pieces(ids)
            prev_words = np.repeat(ids, num_salts)
            padding = [np.full(len(prev_words), self._outline.end_id)] * (
                self._outline.order - 2
            )
            yield self._announce(
                self._shard(prev_words, concat_ranges(0, num_salts)),
                [prev_words, *padding],
            )

    def _merge(self, messages: pa.Table) -> list[NgramCounts]:
        merged = None
        for batch in parcels.batch_messages(
            parcels.opened(messages), 2 * self._outline.tokens_per_shard
        ):
            *ngrams, counts = (
                parcels.concat_columns([merged, batch]) if merged else batch
            )
            merged = ngram_shards.sum_ngram_counts(ngrams, counts)
        *ngrams, counts = merged
        return ngram_shards.count_all_orders(ngrams, counts)

    def offer_totals(self, shard: int, messages: pa.Table) -> pa.Table:
        """Send this shard's part of the totals of spread contexts to where all parts meet."""
        hashes, *partial_totals = parcels.concat_columns(
            (ngram_shards.row_hashes(order.contexts()), order.totals, order.successors)
            for order in self._merge(messages)
        )
        reducer_shards = hash_bucket(hashes, self._outline.shards)
        source_keys = np.full(len(hashes), shard), np.arange(len(hashes))
        return parcels.messages_to_table(
            [self._route.deal(reducer_shards, 0, hashes, *source_keys, *partial_totals)]
        )

    def add_totals(self, _: int, messages: pa.Table) -> pa.Table:
        hashes, source_shards, row_indices, *partial_totals = parcels.concat_messages(
            messages
        )
        context_ids = np.unique(hashes, return_inverse=True)[1]
        sums = [
            np.bincount(context_ids, column).astype(np.int64)[context_ids]
            for column in partial_totals
        ]
        return parcels.messages_to_table(
            [self._route.deal(source_shards, 0, row_indices, *sums)]
        )

    def build(self, shard: int, messages: pa.Table, totals: pa.Table) -> pa.Table:
        orders = self._merge(messages)
        if len(totals):
            row_indices, *sums = parcels.concat_messages(totals)
            sums = np.stack(sums)[:, np.argsort(row_indices)]
            for order in orders:
                num_salted = np.searchsorted(order.contexts()[0], self.first_whole_id)
                order.totals[:num_salted], order.successors[:num_salted] = sums[
                    :, :num_salted
                ]
                sums = sums[:, num_salted:]
        with ArrayWriter(self._tries, f"trie-{shard:07d}") as writer:
            ngram_shards.write_trie(
                writer, orders, self._outline.discount, self._unigram
            )
        num_ngrams = sum(np.count_nonzero(order.counts) for order in orders)
        return pa.table(
            {"shard": [shard], "file": [writer.name], "n_ngrams": [num_ngrams]}
        )

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, _, columns in parcels.decode_message_stream(batches):
            block = TokenBlock(*columns)
            ngrams = self._ngrams(block)
            source_keys = np.broadcast_to(
                block_id, block.ids.shape
            ), offsets_to_run_ids(block.offsets)
            yield self._route.deal(
                self._shard_of(ngrams[0], ngrams[-1]), 0, *source_keys, *ngrams
            )

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the n-gram costs per document. Requests must be sorted by ``file``."""
        requests = (
            pair
            for batch in batches
            for pair in zip(batch["file"].to_pylist(), parcels.opened(batch))
        )
        for file_name, file_requests in groupby(requests, itemgetter(0)):
            yield from self._walk(file_name, map(itemgetter(1), file_requests))

    def _walk(
        self, file_name: str | None, requests: Iterable[DecodedMessage]
    ) -> Iterator[pa.RecordBatch]:
        trie = ngram_shards.Trie(
            file_name and ArrayFile(self._tries, file_name), self._outline.order
        )
        for block_ids, doc_indices, *ngrams in parcels.batch_messages(
            requests, _QUERIES_PER_TRAVERSAL
        ):
            unique_ngrams, inverse = ngram_shards.distinct_rows(ngrams)
            starts = ngram_shards.run_starts([block_ids, doc_indices])
            sums = np.add.reduceat(self._costs(trie, unique_ngrams)[inverse], starts)
            yield self._route.deal(block_ids[starts], 0, doc_indices[starts], sums)

    def _costs(self, trie: ngram_shards.Trie, ngrams: Columns) -> np.ndarray:
        """Return each word's cost, with salted contexts' back-offs shifted to the previous n-gram."""
        *contexts, words = ngrams
        steps = trie.descend(contexts)
        costs = trie.costs(steps, words, self._unigram)
        if len(steps) > 1:
            costs -= self._charged_before(contexts[0]) * sum(
                step.backoffs for step in steps[1:]
            )
            if len(salted_indices := np.flatnonzero(self._charged_before(words))):
                next_contexts = [
                    column[salted_indices] for column in (words, *contexts[:-1])
                ]
                next_contexts, inverse = ngram_shards.distinct_rows(next_contexts)
                costs[salted_indices] += sum(
                    step.backoffs for step in trie.descend(next_contexts)[1:]
                )[inverse]
        return costs

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's token counts and unigram score, keyed by block and position."""
        for block_id, _, columns in parcels.decode_message_stream(batches):
            block = TokenBlock(*columns)
            starts = block.offsets[:-1]
            yield pa.record_batch(
                {
                    "shard": np.full(len(starts), block_id),
                    "place": np.arange(len(starts)),
                    "doc_id": pa.array(block.doc_ids, mask=block.lacks_id == 1),
                    "n_tokens": np.diff(block.offsets),
                    "n_known": np.add.reduceat(block.ids != UNKNOWN_ID, starts),
                    "train_tokens": np.full(len(starts), self._outline.tokens),
                    "base_score": np.add.reduceat(
                        np.log10(self._unigram(block.ids)), starts
                    ),
                }
            )


def _with_scores(_: int, documents: pa.Table, answers: pa.Table) -> pa.Table:
    costs = np.bincount(*parcels.concat_messages(answers))[
        documents["place"].to_numpy()
    ]
    return documents.append_column("score", pa.array(0.0 - costs / STEPS_PER_DECADE))


def _outline(
    vocabulary: DataFrame, vocabulary_shards: int, config: LanguageModelConfig
) -> _ModelMetadata:
    end_id = F.max(F.when(F.col("word") == END_OF_TEXT, F.col("id"))).alias("end_id")
    first_id = F.min("id").alias("id")
    num_types = F.count("*").alias("types")
    count_groups = vocabulary.groupBy("n").agg(first_id, num_types, end_id)
    count_groups = sorted(count_groups.collect(), key=itemgetter("id"))
    return _ModelMetadata(
        **asdict(config),
        tokens=sum(group.n * group.types for group in count_groups),
        types=sum(group.types for group in count_groups),
        end_id=next(
            (group.end_id for group in count_groups if group.end_id), UNKNOWN_ID
        ),
        vocabulary_shards=vocabulary_shards,
        first_ids=(UNKNOWN_ID, *(group.id for group in count_groups)),
        counts=(0, *(group.n for group in count_groups)),
    )


def train(
    docs: DataFrame,
    model_dir: Location,
    config: LanguageModelConfig = LanguageModelConfig(),
    training_ids: Location | None = None,
) -> DataFrame:
    """Train on every full ``text``, write the model to a new ``model_dir`` and return its manifest.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Null
    texts are treated as empty, and rows are not deduplicated. With no training rows, every text
    gets probability 1. If ``training_ids`` (a new directory) is given, the texts are saved there as
    word ids for reuse by ``score``.
    """
    if config.order < 2 or not 0 < config.discount <= 1:
        raise ValueError("order must be at least 2, and discount above 0 and at most 1")
    spark = docs.sparkSession
    num_bytes = text_bytes(docs)
    vocabulary_shards = config.vocabulary_tasks(num_bytes)
    with scratch_folder(spark, "ngram-counts") as staging_dir:
        with scratch_folder(spark, "training-words") as scratch:
            router = ShardRouter(
                max(vocabulary_shards, num_bytes // BLOCK_BYTES), config.max_fan_out
            )
            texts = SplitTexts(docs, vocabulary_shards, 1, router, scratch)
            vocabulary = materialize(texts.vocabulary(), model_dir / "vocabulary")
            encoded = materialize(
                texts.with_ids(vocabulary), training_ids or staging_dir / "ids"
            )
        metadata = _outline(vocabulary, vocabulary_shards, config)
        router = ShardRouter(metadata.shards, config.max_fan_out)
        model = _Model(metadata, (model_dir / "tries").uri, router)
        salted_words = vocabulary.filter(F.col("id") < int(model.first_whole_id))
        placeholders = salted_words.mapInArrow(
            model.announce_words, SHARD_MESSAGE_SCHEMA
        )
        ngram_counts = router.deliver(
            encoded.mapInArrow(model.count, SHARD_MESSAGE_SCHEMA).union(placeholders)
        )
        ngram_counts = materialize_bucketed(
            ngram_counts, staging_dir / "counts", "shard"
        )
        (model_dir / "outline.json").write_text(json.dumps(asdict(metadata)))
        partial_totals = parcels.apply_per_shard(
            ngram_counts.filter(F.col("tag") == _SPREAD), model.offer_totals
        )
        totals = router.deliver(
            parcels.apply_per_shard(router.deliver(partial_totals), model.add_totals)
        )
        totals = materialize(totals, staging_dir / "totals")
        manifest = parcels.apply_per_cogrouped_shard(
            ngram_counts, totals, model.build, _MANIFEST_SCHEMA
        )
        return materialize(manifest, model_dir / "manifest")


def score(
    docs: DataFrame, model_dir: Location, training_ids: Location | None = None
) -> DataFrame:
    """Score every row's full ``text`` with the model in ``model_dir``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    the log10 probabilities ``base_score`` (unigram model) and ``score`` (n-gram model). Null texts
    are treated as empty, duplicate rows and null ids are preserved, and other columns are ignored.

    If the ``training_ids`` that ``train`` wrote for this model are given, the training texts are
    scored in addition to ``docs``, without repeating tokenization or vocabulary lookup.
    """
    spark = docs.sparkSession
    num_bytes = text_bytes(docs)
    metadata = _ModelMetadata(**json.loads((model_dir / "outline.json").read_text()))
    vocabulary_shards = metadata.vocabulary_shards
    router = ShardRouter(
        max(metadata.shards, vocabulary_shards, num_bytes // BLOCK_BYTES),
        metadata.max_fan_out,
    )
    model = _Model(metadata, (model_dir / "tries").uri, router)
    shard_files = read_table(model_dir / "manifest").select("shard", "file")
    with scratch_folder(spark, "scoring-ids") as staging_dir:
        with scratch_folder(spark, "scoring-words") as scratch:
            num_replicas = num_partitions_for(
                metadata.vocabulary_tasks(num_bytes), 2 * vocabulary_shards
            )
            texts = SplitTexts(docs, vocabulary_shards, num_replicas, router, scratch)
            encoded = materialize(
                texts.with_ids(read_table(model_dir / "vocabulary")), staging_dir
            )
        if training_ids:
            # Block ids start at 0 in both tables, so remap them to even and odd to avoid collisions.
            training_blocks = read_table(training_ids).withColumn(
                "shard", 2 * F.col("shard")
            )
            encoded = training_blocks.union(
                encoded.withColumn("shard", 2 * F.col("shard") + 1)
            )
        requests = router.deliver(encoded.mapInArrow(model.ask, SHARD_MESSAGE_SCHEMA))
        requests = requests.join(broadcast_if_small(shard_files), "shard", "left")
        # Any task can memory-map any trie, so Spark may split a skewed shard's requests.
        requests = requests.hint("rebalance", "shard").sortWithinPartitions("file")
        answers = router.deliver(
            requests.mapInArrow(model.answer, SHARD_MESSAGE_SCHEMA)
        )
        doc_stats = encoded.mapInArrow(model.describe, _DOCUMENT_SCHEMA)
        schema = f"{_DOCUMENT_SCHEMA}, score double"
        scores = parcels.apply_per_cogrouped_shard(
            doc_stats, answers, _with_scores, schema
        )
        return materialize_result(scores.drop("shard", "place"), "scores")
