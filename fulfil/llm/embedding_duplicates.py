"""Find near-duplicate vectors with query-aware LSH collision counting (Huang et al., VLDB 2015).

Unit vectors are projected onto random lines, and each projection is sorted. A vector *collides*
with a query when it falls in a window centred on the query's projection. For a pair at the
similarity threshold the collision count is binomial, which determines the minimum count for the
target recall. Cosine similarity is computed only for candidate pairs that reach that count.

Identical vectors are deduplicated first. Each label is searched in tiles of two blocks, which emit
link counts and a spanning forest instead of pairs. To avoid quadratic work on a large label, its
vectors are first bucketed into cells by the signs of additional projections, using as many
independent hash tables as the target recall requires.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.components import (
    connected_components,
    union_components,
    with_root,
)
from fulfil.llm.support.tables import (
    materialize,
    materialize_result,
    join_group_summary,
)
from fulfil.llm.support.tiles import partition_by_tile, iter_tiles, assign_tiles
from fulfil.sources.storage import Location, scratch_folder

_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class CollisionSearchConfig:
    """LSH search settings.

    ``recall`` is the minimum probability of finding a link. Pairs above the similarity threshold
    are found with higher probability.
    """

    min_cosine: float = 0.93
    recall: float = 0.9999
    projections: int = 32
    window_radii: float = 1.5
    block_rows: int = 2048
    seed: int = 0

    @property
    def half_window(self) -> float:
        return self.window_radii * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def _miss(self) -> float:
        """The false negative rate allowed per stage (collision counting and bucketing)."""
        return (1 - self.recall) / 2

    @property
    def min_collisions(self) -> int:
        n = self.projections
        p = math.erf(self.window_radii / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self._miss for probability in cdf)

    def cells_for(self, n_vectors: int) -> tuple[int, int]:
        """Return the sign bits per cell and hash table count that minimize vector replication."""
        p_same_sign = 1 - math.acos(self.min_cosine) / math.pi
        plans = [(0, 1)] + [
            (
                n_bits,
                math.ceil(
                    math.log(self._miss)
                    / math.log(max(1 - p_same_sign**n_bits, 1e-300))
                ),
            )
            for n_bits in range(1, 31)
        ]
        return min(
            plans,
            key=lambda plan: plan[1] * (1 + n_vectors / self.block_rows / 2 ** plan[0]),
        )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(list_array)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(vectors: np.ndarray, n_projections: int, *seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).standard_normal((n_projections, vectors.shape[1]))
        @ vectors.T
    )


def _assign_cells(
    search: CollisionSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.stack(
            [batch["size"].to_numpy(), batch["dimensions"].to_numpy()], axis=1
        )
        for shape in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == shape).all(axis=1))
            vectors, (n_bits, n_tables) = _unit_vectors(
                rows["vector"]
            ), search.cells_for(shape[0])
            cells = [
                (1 << np.arange(n_bits))
                @ (_project(vectors, n_bits, search.seed, 1 + table) > 0)
                for table in range(n_tables)
            ]
            cell_lists = pa.array(list(np.stack(cells, axis=1)), pa.list_(pa.int32()))
            yield rows.select(["space", "node", "copies", "vector"]).append_column(
                "cells", cell_lists
            )


def _window_members(
    projection: np.ndarray, centres: np.ndarray, half_window: float
) -> np.ndarray:
    """Return a bitset per centre marking the projected points that fall within its window."""
    order = np.argsort(projection)
    prefix_bitsets = np.zeros((len(projection) + 1, -(-len(projection) // 64)), "<i8")
    prefix_bitsets[np.arange(len(projection)) + 1, order >> 6] = 1 << (order & 63)
    np.bitwise_or.accumulate(prefix_bitsets, out=prefix_bitsets)
    start = np.searchsorted(projection[order], centres - half_window, "left")
    stop = np.searchsorted(projection[order], centres + half_window, "right")
    return prefix_bitsets[stop] ^ prefix_bitsets[start]


def find_collisions(
    queries: np.ndarray, targets: np.ndarray, search: CollisionSearchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query batch's start index and a mask of the targets reaching ``min_collisions``.

    The counters are bit-sliced, so one operation updates 64 pairs. They are initialized so that
    they overflow at the required collision count.
    """
    query_projections = _project(queries, search.projections, search.seed, 0)
    target_projections = _project(targets, search.projections, search.seed, 0)
    counter_bits = search.projections.bit_length()
    initial = 2**counter_bits - search.min_collisions
    shape = (len(queries), -(-len(targets) // 64))
    *bit_planes, overflow = (
        np.full(shape, -(initial >> bit & 1), "<i8") for bit in range(counter_bits + 1)
    )
    for projection, centres in zip(target_projections, query_projections, strict=True):
        carry = _window_members(projection, centres, search.half_window)
        for bit_plane in bit_planes:
            bit_plane ^= carry
            carry &= ~bit_plane
        overflow |= carry
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        packed_mask = overflow[start : start + _QUERIES_PER_STEP].view(np.uint8)
        yield start, np.unpackbits(
            packed_mask, axis=1, count=len(targets), bitorder="little"
        ).view(bool)


def _links_in_tile(
    search: CollisionSearchConfig, tile: pa.Table, split: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _unit_vectors(tile["vector"])
    earlier_tables = _to_matrix(tile["cells"]).T[: tile["table"][0].as_py()]
    for start, candidates in find_collisions(
        vectors[: split or None], vectors[split:], search
    ):
        if not split:
            candidates = np.triu(candidates, start + 1)
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        a, b = start + rows, split + columns
        linked = candidates[np.ix_(rows, columns)] & (
            vectors[a] @ vectors[b].T >= search.min_cosine
        )
        for cells in earlier_tables:
            # Deduplicate across hash tables: count a pair only in the first where it shares a cell.
            linked &= cells[a, None] != cells[b]
        a_indices, b_indices = np.nonzero(linked)
        yield a[a_indices], b[b_indices]


def _search_tiles(
    search: CollisionSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, split in iter_tiles(batches):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _links_in_tile(search, tile, split):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_components(roots, a, b)
        tile_components = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        )
        yield tile_components.filter(link_counts > 0)


def _find_tile_components(
    unique_vectors: DataFrame, search: CollisionSearchConfig, scratch: Location
) -> DataFrame:
    """Return the tile-local ``root`` and ``links`` count for each linked ``node`` in each tile."""
    unique_vectors = unique_vectors.withColumn("dimensions", F.size("vector"))
    search_spaces = unique_vectors.groupBy("label", "dimensions").agg(
        F.min("node").alias("space"), F.count("*").alias("size")
    )
    bucketed = join_group_summary(
        unique_vectors, search_spaces, ["label", "dimensions"], scratch
    ).mapInArrow(
        partial(_assign_cells, search),
        "space long, node long, copies long, vector array<double>, cells array<int>",
    )
    cell_members = materialize(bucketed, scratch / "cells").select(
        "*", F.posexplode("cells").alias("table", "cell"), F.lit(True).alias("probe")
    )
    tiles = assign_tiles(
        cell_members, ["space", "table", "cell"], "node", search.block_rows, scratch
    )
    tile_components = partition_by_tile(tiles, "node").mapInArrow(
        partial(_search_tiles, search), "node long, root long, links long"
    )
    return materialize(tile_components, scratch / "found")


def embedding_components(
    embeddings: DataFrame, search: CollisionSearchConfig = CollisionSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept``.
    Two vectors are linked if they have the same non-null label and the same dimension, and their
    double-precision cosine similarity meets the threshold. An ``embedding`` that is null, empty or
    all zeros, or has a null or non-finite element, is never linked. The output has one row per
    ``vec_id``: duplicate ids use the minimum (label, vector), rows with a null id are dropped, and
    other columns are ignored.
    """
    content = F.struct(
        "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    vectors = (
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(content).alias("content"))
        .select("vec_id", "content.*")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    with scratch_folder(embeddings.sparkSession, "embedding-duplicates") as scratch:
        vectors = materialize(vectors, scratch / "vectors")
        unique_vectors = vectors.filter(is_valid).groupBy("label", "vector")
        unique_vectors = unique_vectors.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        unique_vectors = materialize(unique_vectors, scratch / "distinct")
        tile_components = _find_tile_components(unique_vectors, search, scratch)
        roots = connected_components(tile_components.select("node", "root"), scratch)
        degrees = tile_components.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_root(
            unique_vectors.join(degrees, "node", "left"), roots, "node", "root"
        )
        component_id = F.coalesce("root", "vec_id")
        result = vectors.join(nodes, ["label", "vector"], "left").select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (F.col("vec_id") == component_id).alias("kept"),
        )
        return materialize_result(result, "embedding-components")
