"""Interpolated modified Kneser-Ney training (Chen and Goodman, 1998) and perplexity scoring.

Tokens are case-sensitive alphanumeric runs and punctuation runs. An out-of-vocabulary (OOV) token
maps to its word shape, such as "capitalised word" or "symbols", and shares that shape's probability
with all OOV tokens in the training text. A token that repeats those just before it is handled the
same way, since one common word repeated many times would otherwise score as a probable text.

The model is estimated by joining count tables and then converted to one weight per n-gram: its gain
over backing off, plus its back-off weight as a context. The log probability of a text is the sum of
the weights of its n-grams of all orders. Scoring is therefore a single join, sharded by the last
two tokens, with partial sums aggregated per document. A fixed-size Bloom filter keeps tokens that
cannot match out of the shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support import parcels
from fulfil.llm.support.arrays import (
    append_to_runs,
    hash_bucket,
    offsets_to_run_ids,
    previous_in_runs,
)
from fulfil.llm.support.tables import (
    num_partitions_for,
    materialize,
    text_bytes,
    select_texts,
    join_group_summary,
)
from fulfil.llm.support.words import (
    WHITESPACE_BYTE_KINDS,
    DictionaryEncodedWords,
    split_words,
    text_blocks,
)
from fulfil.sources.storage import Location, scratch_folder

# An n-gram is packed into a long, with this many bits per token and the last token in the low bits.
_BITS_PER_TOKEN = 15
_START, _END, _ECHO, _OTHER = range(4)
_WORD_SHAPE_FUNCTIONS = (
    "utf8_is_digit",
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_alnum",
)
_FIRST_WORD_ID = _OTHER + 1 + len(_WORD_SHAPE_FUNCTIONS)
MAX_VOCABULARY = (1 << _BITS_PER_TOKEN) - _FIRST_WORD_ID

_BYTE_KINDS = WHITESPACE_BYTE_KINDS.copy()
_BYTE_KINDS[[byte for byte in range(ord("!"), 128) if not chr(byte).isalnum()]] = 2

# Weights are fixed-point log10 values (millionths), so sums do not depend on the summation order.
_FIXED_POINT_SCALE = 1e6
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BYTES_PER_MODEL_COPY = 256 << 20
_BLOOM_FILTER_BYTES = 4 << 20


def _repeated_token_mask(words: DictionaryEncodedWords) -> np.ndarray:
    """Flag tokens that repeat the previous token or end a bigram that repeats the previous one."""
    tokens = words.codes + offsets_to_run_ids(words.offsets).astype(np.int64) * len(
        words.distinct
    )
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[1:] = tokens[1:] == tokens[:-1]
    matches_lag_two = tokens[2:] == tokens[:-2]
    is_repeat[3:] |= matches_lag_two[1:] & matches_lag_two[:-1]
    return is_repeat


@dataclass(frozen=True)
class NgramTokenizer:
    """Tokenizes texts into n-grams of ``order`` tokens."""

    vocabulary: tuple[str, ...]
    order: int

    def ngrams(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the ``doc_id`` and n-gram at each token and start or end marker."""
        vocabulary = pa.array(self.vocabulary, pa.large_string())
        for block in text_blocks(batches):
            words = split_words(block["text"], _BYTE_KINDS)
            shape_masks = [
                np.asarray(pc.call_function(name, [words.distinct]))
                for name in _WORD_SHAPE_FUNCTIONS
            ]
            shape_ids = np.select(
                shape_masks, range(_OTHER + 1, _FIRST_WORD_ID), _OTHER
            )
            vocab_indices = (
                pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()
            )
            ids = np.where(
                vocab_indices < 0, shape_ids, vocab_indices + _FIRST_WORD_ID
            )[words.codes]
            ids[_repeated_token_mask(words)] = _ECHO
            ids, offsets = append_to_runs(
                *append_to_runs(ids, words.offsets, _END), _START
            )
            # Rotate by one to move each start marker from the end of a text to the front of the next.
            ngrams = ids = np.roll(ids, 1)
            for _ in range(self.order - 1):
                ngrams = (
                    previous_in_runs(ngrams, offsets, _START) << _BITS_PER_TOKEN | ids
                )
            yield block["doc_id"].fill_null(0).to_numpy()[
                offsets_to_run_ids(offsets)
            ], ngrams


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``shards`` has one message per shard, with n-grams and weights by order."""

    tokens: NgramTokenizer
    shards: DataFrame
    shard_count: int


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << _BITS_PER_TOKEN * length) - 1)


def _ngram_suffix_column(length: int) -> Column:
    return F.col("ngram").bitwiseAND((1 << _BITS_PER_TOKEN * length) - 1)


def _token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_words(block["text"], _BYTE_KINDS)
        tokens = words.distinct.cast(pa.string())
        yield pa.record_batch({"token": tokens, "n": np.bincount(words.codes)})


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    count_of_counts = n1, n2, n3, n4
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _interpolate(
    counts: DataFrame,
    lower_level: DataFrame | None,
    order: int,
    num_types: int,
    scratch: Location,
) -> DataFrame:
    """Return each ``ngram``, its ``probability``, context ``backoff`` and ``lower``-order estimate."""
    n = F.col("n")
    discount_values = discounts(
        *counts.agg(*[F.count_if(n == k) for k in (1, 2, 3, 4)]).first()
    )
    counts = counts.withColumns(
        {
            "context": F.shiftright("ngram", _BITS_PER_TOKEN),
            "discount": F.get(
                F.lit(list(discount_values)), F.least(n, F.lit(3)).cast("int") - 1
            ),
        }
    )
    contexts = counts.groupBy("context").agg(
        F.sum(n).alias("total"), (F.sum("discount") / F.sum(n)).alias("backoff")
    )
    joined_df = join_group_summary(counts, contexts, ["context"], scratch)
    if lower_level is None:
        joined_df = joined_df.withColumn("lower", F.lit(1 / num_types))
    else:
        suffix_df = lower_level.select(
            F.col("ngram").alias("suffix"), F.col("probability").alias("lower")
        )
        joined_df = joined_df.join(
            suffix_df, _ngram_suffix_column(order - 1) == F.col("suffix")
        )
    probability = (n - F.col("discount")) / F.col("total") + F.col("backoff") * F.col(
        "lower"
    )
    return joined_df.select(
        "ngram", "context", "backoff", "lower", probability.alias("probability")
    )


def _weights(levels: list[DataFrame], num_types: int, num_oov_types: int) -> DataFrame:
    def select_terms(
        df: DataFrame, order: int, ngram_col: str, weight: Column
    ) -> DataFrame:
        return df.select(F.lit(order), ngram_col, weight).toDF(
            "order", "ngram", "weight"
        )

    root_backoff = levels[0].agg(F.max("backoff")).first()[0] or 1.0
    is_shape = F.col("id").between(_ECHO, _FIRST_WORD_ID - 1).cast("int")
    base_weight = math.log10(root_backoff / num_types) - is_shape * math.log10(
        num_oov_types + 1
    )
    terms = [
        select_terms(
            levels[0].sparkSession.range(_END, _END + num_types), 1, "id", base_weight
        )
    ]
    for order, level in enumerate(levels, 1):
        gain = F.log10(F.col("probability") / F.col("backoff") / F.col("lower"))
        terms.append(select_terms(level, order, "ngram", gain))
        if order > 1:
            contexts = level.groupBy("context").agg(F.max("backoff").alias("backoff"))
            terms.append(
                select_terms(contexts, order - 1, "context", F.log10("backoff"))
            )
    total_weight = (
        F.rint(F.sum("weight") * _FIXED_POINT_SCALE).cast("int").alias("weight")
    )
    return reduce(DataFrame.union, terms).groupBy("order", "ngram").agg(total_weight)


def _shard_weights(weights: DataFrame, order: int, shard_count: int) -> DataFrame:
    """Hash-partition weights by their last two tokens, replicating unigrams to every shard."""

    def route_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.stack([column.to_numpy() for column in batch.columns])
            unigrams, higher_order = (
                columns[:, columns[0] == 1],
                columns[:, columns[0] > 1],
            )
            yield parcels.deal(
                hash_bucket(_ngram_suffix(higher_order[1], 2), shard_count),
                0,
                *higher_order,
            )
            yield from (
                parcels.encode_message(shard, 0, *unigrams)
                for shard in range(shard_count)
            )

    def merge_shard(shard: int, messages: pa.Table) -> pa.Table:
        orders, ngrams, values = parcels.concat_messages(messages)
        columns = []
        for length in range(1, order + 1):
            indices = np.flatnonzero(orders == length)
            indices = indices[np.argsort(ngrams[indices])]
            columns += [
                np.diff(ngrams[indices], prepend=0),
                values[indices].astype(np.int32),
            ]
        return parcels.messages_to_table([parcels.encode_message(shard, 0, *columns)])

    return parcels.apply_per_shard(
        weights.mapInArrow(route_weights, parcels.SHARD_MESSAGE_SCHEMA), merge_shard
    )


def _estimate(
    texts: DataFrame, order: int, vocabulary_size: int, scratch: Location
) -> tuple[NgramTokenizer, DataFrame]:
    total_count = F.sum("n").alias("n")
    token_counts = (
        texts.mapInArrow(_token_counts, "token string, n long")
        .groupBy("token")
        .agg(total_count)
    )
    token_counts = materialize(token_counts, scratch / "tokens")
    top_tokens = (
        token_counts.filter("n > 1")
        .orderBy(F.desc("n"), "token")
        .limit(vocabulary_size)
    )
    tokenizer = NgramTokenizer(tuple(row.token for row in top_tokens.collect()), order)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ngrams in tokenizer.ngrams(batches):
            unique_ngrams, counts = np.unique(
                ngrams[ngrams != _START], return_counts=True
            )
            yield pa.record_batch({"ngram": unique_ngrams, "n": counts})

    top_order_counts = (
        texts.mapInArrow(count_ngrams, "ngram long, n long")
        .groupBy("ngram")
        .agg(total_count)
    )
    counts = {order: materialize(top_order_counts, scratch / f"counts-{order}")}
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct tokens preceding the n-gram.
        by_suffix = counts[length + 1].groupBy(
            _ngram_suffix_column(length).alias("ngram")
        )
        counts[length] = materialize(
            by_suffix.agg(F.count("*").alias("n")), scratch / f"counts-{length}"
        )
    num_types = _FIRST_WORD_ID - 1 + len(tokenizer.vocabulary)
    levels = []
    for length in range(1, order + 1):
        level = _interpolate(
            counts[length], levels[-1] if levels else None, length, num_types, scratch
        )
        levels.append(materialize(level, scratch / f"probabilities-{length}"))
    return tokenizer, _weights(
        levels, num_types, token_counts.count() - len(tokenizer.vocabulary)
    )


def train(
    docs: DataFrame,
    model_dir: Location,
    order: int = 3,
    vocabulary_size: int = MAX_VOCABULARY,
    shard_count: int = 8,
) -> KneserNey:
    """Train a model of order 2 to 4 on all of ``docs`` and write it to a new ``model_dir``.

    The vocabulary holds the most frequent tokens that occur at least twice. Each shard must fit in
    a task's memory: allow one per 10 MB of training text. Null texts are treated as empty, and with
    no training text the token distribution is uniform.
    """
    if not 2 <= order <= 63 // _BITS_PER_TOKEN or vocabulary_size > MAX_VOCABULARY:
        raise ValueError(
            f"order must be 2 to 4, and vocabulary_size at most {MAX_VOCABULARY}"
        )
    with scratch_folder(docs.sparkSession, "kneser-ney") as scratch:
        tokenizer, weights = _estimate(
            select_texts(docs), order, vocabulary_size, scratch
        )
        shards = materialize(_shard_weights(weights, order, shard_count), model_dir)
    return KneserNey(tokenizer, shards, shard_count)


def _weight_tables(shard: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decode a shard into the sorted n-grams and their weights for each order."""
    columns = parcels.concat_messages(shard)
    return [
        (np.cumsum(deltas), weights)
        for deltas, weights in zip(columns[::2], columns[1::2])
    ]


def _bloom_bit_index(ngrams: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash n-grams to Bloom filter bit indices, independently of the sharding hash."""
    return hash_bucket(~ngrams, num_bits)


def _build_bloom_filters(model: KneserNey) -> np.ndarray:
    """Build one bit-packed, single-hash Bloom filter per shard over its n-grams of order 2 and up."""
    num_bits = 8 * num_partitions_for(_BLOOM_FILTER_BYTES, model.shard_count)

    def build_filter(shard: int, messages: pa.Table) -> pa.Table:
        bits = np.zeros(num_bits, bool)
        for ngrams, _ in _weight_tables(messages)[1:]:
            bits[_bloom_bit_index(ngrams, num_bits)] = True
        packed = np.packbits(bits, bitorder="little")
        return pa.table({"shard": [shard], "bits": [packed.tobytes()]})

    rows = parcels.apply_per_shard(
        model.shards, build_filter, "shard long, bits binary"
    ).collect()
    return np.stack([np.frombuffer(row.bits, np.uint8) for row in sorted(rows)])


def _mask_unmatched_context(
    ngrams: np.ndarray, shards: np.ndarray, bloom_filters: np.ndarray, order: int
) -> list[np.ndarray]:
    """Unpack n-grams into one column per token, in text order, masking context that cannot match.

    Tokens beyond the longest possible match are replaced with end markers, which never occur as
    context in the model and compress well.
    """
    columns = [_ngram_suffix(ngrams, 1)]
    may_match = True
    for length in range(2, order + 1):
        bit_index = _bloom_bit_index(
            _ngram_suffix(ngrams, length), 8 * bloom_filters.shape[1]
        )
        may_match = may_match & (
            bloom_filters[shards, bit_index >> 3] >> (bit_index & 7) & 1 == 1
        )
        columns.append(
            np.where(
                may_match,
                _ngram_suffix(ngrams >> _BITS_PER_TOKEN * (length - 1), 1),
                _END,
            )
        )
    return columns[::-1]


def _join_shard(requests: pa.Table, model: pa.Table) -> pa.Table:
    """Return each document's partial token count and weight sum for this shard."""
    tables = _weight_tables(model)
    partial_sums = [np.empty((3, 0), np.int64)]
    for _, _, (doc_ids, *tokens) in parcels.opened(requests):
        ngrams = reduce(lambda ngram, token: ngram << _BITS_PER_TOKEN | token, tokens)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        total_weights = np.zeros(len(unique_ngrams), np.int64)
        for length, (model_ngrams, weights) in enumerate(tables, 1):
            if len(model_ngrams):
                suffixes = _ngram_suffix(unique_ngrams, length)
                indices = np.minimum(
                    np.searchsorted(model_ngrams, suffixes), len(model_ngrams) - 1
                )
                total_weights += np.where(
                    model_ngrams[indices] == suffixes, weights[indices], 0
                )
        starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
        doc_sums = np.add.reduceat(
            [tokens[-1] != _START, total_weights[inverse]], starts, axis=1
        )
        partial_sums.append(np.vstack([doc_ids[starts], doc_sums]))
    return pa.table(list(np.hstack(partial_sums)), ["doc_id", "n_tokens", "weight"])


def perplexities(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (including the end marker) and full-text ``perplexity``.

    Null texts are treated as empty. Rows are aggregated by ``doc_id``, and null ids are dropped.
    Each shard is replicated once per fixed amount of text to avoid skew from frequent n-grams.
    """
    texts = select_texts(docs).dropna()
    tokenizer = model.tokens
    shard_count = model.shard_count
    num_replicas = num_partitions_for(text_bytes(texts), _TEXT_BYTES_PER_MODEL_COPY)
    bloom_filters = _build_bloom_filters(model)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pick the replica by partition id so routing is deterministic across task retries.
        replica_id = TaskContext.get().partitionId() % num_replicas
        for doc_ids, ngrams in tokenizer.ngrams(batches):
            shards = hash_bucket(_ngram_suffix(ngrams, 2), shard_count)
            columns = _mask_unmatched_context(
                ngrams, shards, bloom_filters, tokenizer.order
            )
            yield parcels.deal(shards, replica_id, doc_ids, *columns)

    replica_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    requests = texts.mapInArrow(build_requests, parcels.SHARD_MESSAGE_SCHEMA).groupBy(
        "shard", "tag"
    )
    weights = model.shards.withColumn("tag", replica_ids).groupBy("shard", "tag")
    partial_sums = requests.cogroup(weights).applyInArrow(
        _join_shard, "doc_id long, n_tokens long, weight long"
    )
    return partial_sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.pow(
            F.lit(10), -F.sum("weight") / _FIXED_POINT_SCALE / F.sum("n_tokens")
        ).alias("perplexity"),
    )
