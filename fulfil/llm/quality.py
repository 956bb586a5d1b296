"""Quality classifier that rejects documents with much higher perplexity than trusted text.

A Kneser-Ney model is trained on a sample of the trusted documents. The rest are held out, and a
quantile of their perplexities sets the threshold for each language. The threshold is therefore
independent of the amount of low-quality text, and nothing is dropped from a clean corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfil.llm import kneser_ney
from fulfil.llm.support.tables import (
    broadcast_if_small,
    coalesce_empty,
    num_partitions_for,
    materialize,
    materialize_result,
    select_texts,
)
from fulfil.sources.storage import scratch_folder

_SAMPLING_BUCKETS = 1 << 40
_BINS_PER_DECADE = 1000
_TRAINING_BYTES_PER_SHARD = 2 << 20


@dataclass(frozen=True)
class QualityRule:
    """Settings for the perplexity filter.

    The threshold is ``tolerance`` times the ``quantile`` of held-out trusted perplexities. The
    model is trained on a text-hash sample of half the trusted documents, capped at about
    ``max_training_bytes``. Languages with fewer than ``min_trusted`` held-out documents fall back
    to the global quantile. A document is rejected only if its total probability is ``min_odds``
    times lower than the threshold allows, so a short document is not rejected for one rare word.
    """

    quantile: float = 0.9
    tolerance: float = 3.0
    min_odds: float = 1e4
    min_trusted: int = 20
    order: int = 3
    max_training_bytes: int = 16 << 20


def _quantiles(trusted_scores: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute the log10 perplexity quantile per ``lang`` and globally (the ``pooled`` row).

    Quantiles are approximated from a histogram of all rows with a bin width of 0.23%.
    """
    binned = trusted_scores.select(
        "lang", F.ceil(F.log10("perplexity") * _BINS_PER_DECADE).alias("bin")
    )
    histogram = binned.groupingSets([["lang", "bin"], ["bin"]], "lang", "bin").agg(
        (F.grouping("lang") == 1).alias("pooled"), F.count("*").alias("n")
    )
    lang_window = Window.partitionBy("pooled", "lang")
    cumulative = histogram.withColumns(
        {
            "total": F.sum("n").over(lang_window),
            "so_far": F.sum("n").over(lang_window.orderBy("bin")),
        }
    )
    tail_bins = cumulative.filter(F.col("so_far") >= rule.quantile * F.col("total"))
    eligible_bins = tail_bins.filter(
        F.col("pooled") | (F.col("total") >= rule.min_trusted)
    )
    return eligible_bins.groupBy("pooled", "lang").agg(
        (F.min("bin") / _BINS_PER_DECADE).alias("usual")
    )


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``kept``.

    ``trusted_ids`` holds the ``doc_id`` of each known high-quality document. Null text is treated
    as empty, and a null ``lang`` uses the global threshold. If there are too few trusted documents
    for both a training and a held-out set, the threshold is null and all documents are kept. The
    result has one row per ``doc_id``: duplicate rows are aggregated, rows with a null id are
    dropped, and other columns are ignored.
    """
    with scratch_folder(docs.sparkSession, "quality") as scratch:
        metadata = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.struct(
                F.col("lang").cast("string").alias("lang"),
                F.xxhash64(coalesce_empty("text")).alias("content"),
                F.octet_length(coalesce_empty("text")).alias("size"),
            ).alias("facts"),
        )
        metadata = (
            metadata.dropna().groupBy("doc_id").agg(F.min("facts").alias("facts"))
        )
        trusted_flags = trusted_ids.select(
            "doc_id", F.lit(True).alias("trusted")
        ).distinct()
        metadata = metadata.select("doc_id", "facts.*").join(
            trusted_flags, "doc_id", "left"
        )
        metadata = materialize(metadata, scratch / "facts")

        deduplicated = metadata.filter("trusted").groupBy("content", "size")
        deduplicated = deduplicated.agg(F.min("doc_id").alias("doc_id"))
        sample_rate = min(
            0.5,
            rule.max_training_bytes / (deduplicated.agg(F.sum("size")).first()[0] or 1),
        )
        is_sampled = (
            F.pmod("content", F.lit(_SAMPLING_BUCKETS))
            < sample_rate * _SAMPLING_BUCKETS
        )
        sample_ids = broadcast_if_small(
            deduplicated.filter(is_sampled).select("doc_id")
        )
        training = select_texts(docs).join(sample_ids, "doc_id", "left_semi").distinct()
        training = materialize(training, scratch / "training")
        shard_count = num_partitions_for(
            rule.max_training_bytes, _TRAINING_BYTES_PER_SHARD
        )
        model = kneser_ney.train(
            training, scratch / "model", rule.order, shard_count=shard_count
        )

        scored = kneser_ney.perplexities(docs, model).join(metadata, "doc_id")
        scored = materialize(scored, scratch / "scored")
        held_out = scored.filter(
            F.col("trusted") & ~is_sampled & F.lit(not training.isEmpty())
        )
        quantiles = materialize(_quantiles(held_out, rule), scratch / "quantiles")
        global_quantile = quantiles.filter("pooled").agg(F.min("usual")).first()[0]
        log_threshold = F.coalesce("usual", F.lit(global_quantile)) + math.log10(
            rule.tolerance
        )
        excess_log_loss = (F.log10("perplexity") - log_threshold) * F.col("n_tokens")
        results = scored.join(
            broadcast_if_small(quantiles.filter("NOT pooled")), "lang", "left"
        )
        results = results.select(
            "doc_id",
            "lang",
            "n_tokens",
            "perplexity",
            F.pow(F.lit(10), log_threshold).alias("max_perplexity"),
            F.coalesce(excess_log_loss <= math.log10(rule.min_odds), F.lit(True)).alias(
                "kept"
            ),
        )
        return materialize_result(results, "quality-verdicts")
