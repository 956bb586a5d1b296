import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fulfil.llm.support import parcels
from fulfil.llm.support.arrays import pack_bits, take_bits
from fulfil.llm.support.components import connected_components
from fulfil.llm.support.tables import broadcast_if_small
from fulfil.llm.support.tiles import iter_tiles, assign_tiles
from fulfil.llm.support.words import split_words, text_blocks
from tests.comparison import get_query_plan
from tests.llm.graphs import find_connected_components


@settings(deadline=None)
@given(st.integers(0, 57), st.lists(st.integers(0, 2**57), max_size=40))
def test_bit_packing_round_trips_at_every_width(width, numbers):
    values = np.array(numbers, np.int64) % 2**width
    packed = pack_bits(values, width)
    assert (
        take_bits(packed, width, np.arange(len(values))[::-1]).tolist()
        == values[::-1].tolist()
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_partitions_all_entries_by_shard(entries):
    shards, values = np.array(entries, np.int64).reshape(-1, 2).T
    partitions = parcels.opened(parcels.deal(shards, 7, values))
    actual = [(shard, value) for shard, _, (column,) in partitions for value in column]
    assert actual == sorted(entries, key=lambda entry: entry[0])


@settings(deadline=None)
@given(st.lists(st.text(" \n\taé😀 ", max_size=12), max_size=12), st.integers(1, 40))
def test_batched_tokenization_matches_ascii_whitespace_split(texts, max_bytes):
    actual = []
    for block in text_blocks(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
    ):
        words = split_words(block["text"])
        decoded_words = words.distinct.take(words.codes)
        actual += pa.LargeListArray.from_arrays(words.offsets, decoded_words).tolist()
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_assigns_each_candidate_pair_to_exactly_one_bounded_tile(spark, out):
    rows = [(key % 5 == 0, key, key % 3 == 0) for key in range(150)]
    members_df = spark.createDataFrame(rows, "group boolean, key long, probe boolean")
    tiles = (
        assign_tiles(members_df, ["group"], "key", 10, out)
        .orderBy("tile", "side")
        .toArrow()
    )
    pair_counts = Counter()
    for tile, split_index in iter_tiles(tiles.to_batches(7)):
        keys = tile["key"].to_pylist()
        pairs = (
            product(keys[:split_index], keys[split_index:])
            if split_index
            else combinations(keys, 2)
        )
        pair_counts.update(map(frozenset, pairs))
        assert len(keys) < 40
    expected_pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs))


def test_connected_components_across_tasks_match_brute_force(spark, out):
    rng = random.Random(0)
    nodes = rng.sample(range(200), 200)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *[(nodes[40], leaf) for leaf in nodes[40:110]],
    ]
    edges += [tuple(rng.sample(nodes[110:], 2)) for _ in range(40)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    roots = connected_components(edges_df, out, links_per_task=50).collect()
    expected = find_connected_components(200, edges)
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_broadcasts_only_tables_within_row_limit(spark, as_if_huge):
    right_dfs = [broadcast_if_small(spark.range(5), max_rows) for max_rows in (5, 4)]
    plans = [
        get_query_plan(spark.range(9).join(right_df, "id")) for right_df in right_dfs
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
