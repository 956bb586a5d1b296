"""Cluster near-duplicate documents with ProbMinHash, LSH banding and exact verification.

1. Documents with identical shingles are deduplicated to one representative.
2. Representatives whose signatures match in a band share an LSH bucket. Buckets with the same
   *pivot* (their most connected member) are merged into a group.
3. Small groups are compared pairwise. Members of a large group are first compared with the pivot
   only, which resolves a large cluster of near duplicates in linear time. Members still outside the
   pivot's cluster are then compared with all members, in tiles. Bucket sizes are not capped, and
   candidate pairs are never materialized.

Pairs are prefiltered on a compact sketch. Texts are joined in only for candidates that pass, and
every edge is verified with the exact similarity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.prob_minhash import probability_jaccard, shingle_bags, signatures
from fulfil.llm.support.arrays import hash64
from fulfil.llm.support.components import connected_components, with_root
from fulfil.llm.support.tables import (
    broadcast_if_small,
    materialize,
    materialize_result,
    select_texts,
    join_group_summary,
)
from fulfil.llm.support.tiles import partition_by_tile, iter_tiles, assign_tiles
from fulfil.llm.support.words import text_blocks
from fulfil.sources.storage import Location, scratch_folder

_MAX_BROADCAST_SKETCHES = 100_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. With the defaults, the false negative rate is
    1 in 17,000 for a pair at the threshold and 1 in 3.7 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    block_rows: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def min_agreement(self) -> float:
        """Minimum matching registers: five standard deviations below the mean at the threshold."""
        expected = self.registers * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def _compute_sketches(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, 1 << 20):
        bags = shingle_bags(block["text"], rule.shingle_words)
        register_hashes = hash64(
            signatures(bags, rule.registers) ^ hash64(np.arange(rule.registers))
        )
        buckets = (
            register_hashes.reshape(-1, rule.rows_per_band).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(bags) + 1, dtype=np.int32) * rule.bands
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "content": [xxhash.xxh3_128_digest(b"".join(bag)) for bag in bags],
                "sketch": [row.tobytes() for row in register_hashes.astype(np.uint8)],
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }
        )


def _candidate_pairs(
    rule: SimilarityConfig, tile: pa.Table, split: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows from other clusters that pass the sketch filter."""
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    class_ids = tile["class_id"].to_numpy()
    for row in range(split or len(tile) - 1):
        start = split or row + 1
        is_similar = (sketches[start:] == sketches[row]).sum(
            axis=1
        ) >= rule.min_agreement
        if len(
            candidates := start
            + np.flatnonzero(is_similar & (class_ids[start:] != class_ids[row]))
        ):
            yield row, candidates


def _select_candidates(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, split in iter_tiles(batches):
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in _candidate_pairs(rule, tile, split):
            is_candidate[row] = is_candidate[candidates] = True
        if is_candidate.any():
            yield from tile.filter(is_candidate).to_batches()


def _spanning_links(
    rule: SimilarityConfig, tile: pa.Table, split: int
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between rows, skipping pairs that are already connected."""
    class_ids = tile["class_id"].to_numpy().copy()

    @cache
    def get_bag(row: int):
        return shingle_bags(
            tile["text"].slice(row, 1).combine_chunks(), rule.shingle_words
        )[0]

    for row, candidates in _candidate_pairs(rule, tile, split):
        for other in candidates[class_ids[candidates] != class_ids[row]].tolist():
            if class_ids[other] == class_ids[row]:
                continue
            if (
                probability_jaccard(get_bag(row), get_bag(other))
                >= rule.threshold - _ROUNDING_TOLERANCE
            ):
                class_ids[class_ids == class_ids[other]] = class_ids[row]
                yield row, other


def _verify_candidates(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, split in iter_tiles(batches):
        if edges := list(_spanning_links(rule, tile, split)):
            src_ids, dst_ids = tile["doc_id"].to_numpy()[np.array(edges).T]
            yield pa.record_batch({"a": src_ids, "b": dst_ids})


def _pivot_groups(sketches: DataFrame, scratch: Location) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and group ``size`` for documents that share an LSH bucket."""
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(
        join_group_summary(doc_buckets, shared_buckets, ["bucket"], scratch),
        scratch / "buckets",
    )
    connectivity = members.groupBy("doc_id").agg(F.sum("count").alias("reach"))
    pivot_expr = F.max(F.struct("reach", "doc_id"))["doc_id"].alias("pivot")
    pivots = members.join(connectivity, "doc_id").groupBy("bucket").agg(pivot_expr)
    groups = (
        join_group_summary(members, pivots, ["bucket"], scratch)
        .select("pivot", "doc_id")
        .distinct()
    )
    sizes = groups.groupBy("pivot").agg(F.count("doc_id").alias("size"))
    return materialize(
        join_group_summary(groups, sizes, ["pivot"], scratch), scratch / "groups"
    )


def _link_representatives(
    texts: DataFrame, sketches: DataFrame, rule: SimilarityConfig, scratch: Location
) -> DataFrame:
    def find_edges(members: DataFrame) -> DataFrame:
        tiles = assign_tiles(members, ["group"], "doc_id", rule.block_rows, scratch)
        tiles = partition_by_tile(
            tiles.join(sketches.select("doc_id", "sketch"), "doc_id"), "doc_id"
        )
        candidates = tiles.mapInArrow(partial(_select_candidates, rule), tiles.schema)
        candidates = broadcast_if_small(
            materialize(candidates, scratch.fresh("needed")), _MAX_BROADCAST_SKETCHES
        )
        candidate_texts = partition_by_tile(texts.join(candidates, "doc_id"), "doc_id")
        edges = candidate_texts.mapInArrow(
            partial(_verify_candidates, rule), "a long, b long"
        )
        return materialize(edges, scratch.fresh("links"))

    groups = _pivot_groups(sketches, scratch)
    is_large = F.col("size") > rule.block_rows
    edges = find_edges(
        groups.select(
            F.col("pivot").alias("group"),
            "doc_id",
            F.col("doc_id").alias("class_id"),
            (~is_large | (F.col("doc_id") == F.col("pivot"))).alias("probe"),
        )
    )
    roots = connected_components(edges, scratch)
    if (large_groups := groups.filter(is_large)).isEmpty():
        return roots
    large_groups = with_root(
        with_root(large_groups, roots, "pivot", "group"), roots, "doc_id", "class_id"
    )
    is_unmatched = (F.col("class_id") != F.col("group")).alias("probe")
    second_pass = large_groups.select(
        "group", "doc_id", "class_id", is_unmatched
    ).distinct()
    return connected_components(
        find_edges(materialize(second_pass, scratch / "rest")).union(roots), scratch
    )


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its connected component) and ``kept``.

    Two documents are connected if the probability Jaccard similarity of their weighted shingles
    meets the threshold. Null text is treated as empty, and all texts without words are duplicates
    of each other. Texts shorter than a shingle match only identical texts. The result has one row
    per ``doc_id``: duplicate rows count once, rows with a null id are dropped, and other columns
    are ignored.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        schema = "doc_id long, content binary, sketch binary, buckets array<long>"
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, rule), schema),
            scratch / "signed",
        )
        representatives = sketches.groupBy("content").agg(
            F.min("doc_id").alias("first")
        )
        exact_groups = join_group_summary(
            sketches, representatives, ["content"], scratch
        ).drop("content")
        exact_groups = materialize(exact_groups, scratch / "copies")
        roots = _link_representatives(
            texts, exact_groups.filter("doc_id = first"), rule, scratch
        )
        clusters = with_root(exact_groups, roots, "first", "class_id").groupBy("doc_id")
        clusters = clusters.agg(F.min("class_id").alias("class_id"))
        is_canonical = F.col("doc_id") == F.col("class_id")
        return materialize_result(
            clusters.withColumn("kept", is_canonical), "duplicate-classes"
        )
