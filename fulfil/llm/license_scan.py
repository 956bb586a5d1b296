"""Detect license notices with MinHash LSH and exact containment, using only Spark expressions.

Each document is split into overlapping sliding windows of word-bigram shingles. The MinHash band
keys of each window are joined against an index of template windows. Templates with enough matching
windows are then verified: a single span of the document must contain nearly all of their shingles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfil.llm.license_catalog import COMMON_LICENSES, TERMS, LicenseTemplate
from fulfil.llm.support.tables import (
    broadcast_if_small,
    materialize,
    materialize_result,
    select_texts,
)
from fulfil.sources.storage import scratch_folder

_WORD_PATTERN = r"[\p{L}\p{N}]++"
_MIN_TEMPLATE_SHINGLES = 2
_MASK_BITS = 63


@dataclass(frozen=True)
class ScanConfig:
    """License scan settings. Windows of ``window`` shingles start every ``stride`` shingles."""

    min_containment: float = 0.9
    window: int = 4
    stride: int = 2
    rows_per_band: int = 2
    miss_probability: float = 1e-4
    min_share_of_windows: float = 1 / 3

    @property
    def worst_similarity(self) -> float:
        """Lower bound on the Jaccard similarity of an intact template window to its best match.

        A full window is at most half a stride from a document window. A shorter template is
        contained in a document window to the extent that the window overlap allows.
        """
        max_shift = self.stride // 2
        overlap = min(_MIN_TEMPLATE_SHINGLES, self.window - self.stride + 1)
        short_similarity = overlap / (self.window + _MIN_TEMPLATE_SHINGLES - overlap)
        return min(
            (self.window - max_shift) / (self.window + max_shift), short_similarity
        )

    @property
    def bands(self) -> int:
        """Number of LSH bands that keeps the worst-case miss rate within ``miss_probability``."""
        band_miss = 1 - self.worst_similarity**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability) / math.log(band_miss))
            if band_miss
            else 1
        )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)


def _shingle(position: Column) -> Column:
    return F.xxhash64(F.get("words", position), F.get("words", position + 1))


def _shingles(first: Column, last: Column) -> Column:
    """Return the shingles at positions ``first`` through ``last`` as strings."""
    return F.transform(
        F.sequence(first, last),
        lambda pos: F.array_join(F.slice("words", pos + 1, 2), " "),
    )


def _band_keys(
    texts: DataFrame, keep_cols: Sequence[str], stride: int, config: ScanConfig
) -> DataFrame:
    """Return one row per window and LSH band, with ``keep_cols``, ``position`` and ``key``."""
    last_position = F.size("words") - 2
    max_start = F.greatest(last_position - config.window + stride, F.lit(0))
    shingle_cols = [f"shingle_{offset}" for offset in range(config.window)]
    windows = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), max_start, F.lit(stride)))
    ).select(
        *keep_cols,
        "position",
        *[
            _shingle(F.least(F.col("position") + offset, last_position)).alias(name)
            for offset, name in enumerate(shingle_cols)
        ],
    )

    def min_hash(row: int) -> Column:
        salt = F.col("band").bitwiseXOR(F.xxhash64(F.lit(f"row {row}")))
        return F.least(
            *[F.xxhash64(F.col(name).bitwiseXOR(salt)) for name in shingle_cols]
        )

    band_seeds = F.array(*[F.xxhash64(F.lit(band)) for band in range(config.bands)])
    key = F.xxhash64(*map(min_hash, range(config.rows_per_band)))
    return windows.withColumn("band", F.explode(band_seeds)).select(
        *keep_cols, "position", key.alias("key")
    )


def _template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates or any(template.terms not in TERMS for template in templates):
        raise ValueError(f"give at least one template, and only with the terms {TERMS}")
    fields = [
        F.lit(values).alias(name)
        for name, *values in zip(LicenseTemplate._fields, *templates)
    ]
    rows = spark.range(1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("template", "row")
    )
    words = _words("row.text")
    validated_words = F.when(F.size(words) > _MIN_TEMPLATE_SHINGLES, words).otherwise(
        F.raise_error(
            F.concat(F.lit("a template needs three words: "), F.col("row.text"))
        )
    )
    return rows.select(
        "template", "row.license", "row.terms", validated_words.alias("words")
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return candidate (``doc_id``, ``template``) pairs with ``first``/``last`` start positions."""
    matches = _band_keys(texts, ["doc_id"], config.stride, config).join(index, "key")
    start_position = F.col("position") - F.col("offset")
    window_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("offset") % _MASK_BITS
    )
    candidates = matches.groupBy("doc_id", "template", "windows").agg(
        F.bit_count(F.bit_or(window_bit)).alias("hit"),
        F.min(start_position).alias("first"),
        F.max(start_position).alias("last"),
    )
    min_hits = (
        F.least(F.col("windows"), F.lit(_MASK_BITS)) * config.min_share_of_windows
    )
    return candidates.filter(F.col("hit") >= min_hits).select(
        "doc_id", "template", "first", "last"
    )


def _containment() -> Column:
    """Return the highest fraction of ``wanted`` in any span of twice the template ``length``."""
    length = F.col("length")
    last_position = F.greatest(F.size("words") - 2, F.lit(0))

    def clamp(position: Column) -> Column:
        return F.least(F.greatest(position, F.lit(0)), last_position)

    def count_matches(start: Column) -> Column:
        span_shingles = _shingles(start, clamp(start + 2 * length - 1))
        return F.size(F.array_intersect("wanted", span_shingles))

    step = F.shiftright(length, 1)
    starts = F.sequence(
        clamp(F.col("first") - 2 * length), clamp(F.col("last") + length), step
    )
    return F.array_max(F.transform(starts, count_matches)) / F.size("wanted")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``terms`` and maximum ``containment`` per detected license.

    Matching ignores case, punctuation and line breaks. Null and empty texts produce no matches.
    Duplicate rows count once, rows with a null ``doc_id`` are dropped, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with scratch_folder(spark, "license-scan") as scratch:
        catalog = materialize(_template_table(spark, templates), scratch / "templates")
        num_windows = F.greatest(F.size("words") - config.window, F.lit(1))
        index = _band_keys(
            catalog.withColumn("windows", num_windows),
            ["template", "windows"],
            1,
            config,
        )
        index = broadcast_if_small(index.withColumnRenamed("position", "offset"))
        candidates = _find_candidates(
            texts.select("doc_id", _words("text").alias("words")), index, config
        )
        # Group candidates by document (at most one per template) to tokenize each text only once.
        doc_candidates = candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct("template", "first", "last")).alias("candidates")
        )
        doc_candidates = materialize(doc_candidates, scratch / "candidates")
        template_shingles = catalog.select(
            "template",
            "license",
            "terms",
            (F.size("words") - 1).alias("length"),
            F.array_distinct(_shingles(F.lit(0), F.size("words") - 2)).alias("wanted"),
        )
        scored = (
            texts.join(
                broadcast_if_small(doc_candidates, 4_000_000 // len(templates)),
                "doc_id",
            )
            .select("doc_id", _words("text").alias("words"), "candidates")
            .select("doc_id", "words", F.inline("candidates"))
            .join(broadcast_if_small(template_shingles), "template")
            .groupBy("doc_id", "license", "terms")
            .agg(F.max(_containment()).alias("containment"))
        )
        meets_threshold = F.col("containment") >= config.min_containment
        return materialize_result(scored.filter(meets_threshold), "licenses")


def license_report(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses``, their most restrictive ``terms``
    (or ``none``) and the maximum ``containment``."""
    doc_licenses = (
        find_licenses(docs, templates, config)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by(
                "terms", F.array_position(F.lit(list(TERMS)), F.col("terms"))
            ).alias("terms"),
            F.max("containment").alias("containment"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(doc_licenses, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("terms", F.lit("none")).alias("terms"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )
