import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fulfil.llm.embedding_duplicates import (
    CollisionSearchConfig,
    find_collisions,
    embedding_components,
)
from fulfil.llm.queries import EMBEDDING_CLUSTERS_SQL, embedding_clusters
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_by_id
from tests.llm.graphs import find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, node string, kept string"


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SCHEMA
    ).coalesce(2)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_collision_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(0)
    queries = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    noise = l2_normalize(noise - queries * (noise * queries).sum(axis=1, keepdims=True))
    targets = 0.93 * queries + math.sqrt(1 - 0.93**2) * noise
    candidate_mask = np.vstack(
        [
            block_mask
            for _, block_mask in find_collisions(
                queries, targets, CollisionSearchConfig()
            )
        ]
    )
    assert candidate_mask.diagonal().mean() >= 0.999
    assert candidate_mask.mean() < 0.01


@pytest.mark.parametrize(
    ("block_rows", "uses_cells"), [(2048, False), (100, False), (8, True)]
)
def test_edge_counts_and_components_match_brute_force(spark, block_rows, uses_cells):
    rng = np.random.default_rng(1)
    config = CollisionSearchConfig(block_rows=block_rows)
    centroids = rng.normal(size=(60, 32))[np.minimum(rng.integers(0, 90, 600), 59)]
    vectors = (
        centroids + rng.normal(size=(600, 32)) * rng.uniform(0.1, 0.5, (600, 1))
    ).astype("f4")
    vectors[:40] = vectors[40:80:2].repeat(2, axis=0)
    labels = (rng.random(600) < 0.2).astype(int)
    similarities = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
    )
    adjacency = (
        (similarities >= 0.93) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    )
    assert (config.cells_for(400)[0] > 0) == uses_cells

    rows = zip(range(600), vectors.tolist(), labels.tolist(), strict=True)
    actual = collect_by_id(
        embedding_components(make_embeddings_df(spark, rows), config)
    )

    assert [actual[vec_id].n_links for vec_id in range(600)] == adjacency.sum(
        axis=1
    ).tolist()
    components = {vec_id: row.component_id for vec_id, row in actual.items()}
    assert components == find_connected_components(600, np.argwhere(adjacency).tolist())


def test_invalid_or_incomparable_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, -0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    actual = sorted(
        map(tuple, embedding_components(make_embeddings_df(spark, rows)).collect())
    )
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), *singletons]


def test_handles_empty_input(spark):
    assert embedding_components(make_embeddings_df(spark, [])).count() == 0


def test_embedding_clusters_match_reference_sql(spark, sample_dir, tmp_path):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    perturbed_embedding = F.transform(
        "embedding", lambda x, i: (x + 0.066 * F.sin(i)).cast("float")
    )
    perturbed_df = embeddings_df.withColumns(
        {"vec_id": -1 - F.col("vec_id"), "embedding": perturbed_embedding}
    )
    embeddings_df.union(perturbed_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW embeddings AS FROM '{tmp_path}/*/*.parquet'")
        expected = pa.table(connection.sql(EMBEDDING_CLUSTERS_SQL))
    assert set(expected["n_links"].to_pylist()) == {0, 1}
    assert_same_rows(embedding_clusters(spark, str(tmp_path)), expected)
