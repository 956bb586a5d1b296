import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from fulfil.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from fulfil.llm.prob_minhash import probability_jaccard, shingle_bags, signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.llm.graphs import find_connected_components


def reference_shingle_weights(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(a, b):
    weight_pair_counts = Counter(
        (a.get(shingle, 0), b.get(shingle, 0)) for shingle in a | b
    )
    return sum(
        count / sum(n * max(p / x, q / y) for (p, q), n in weight_pair_counts.items())
        for (x, y), count in weight_pair_counts.items()
        if x and y
    )


def perturb_text(rng, text, n_replacements):
    words = text.split()
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = rng.choice(VOCABULARY)
    return " ".join(words)


def test_signatures_approximate_probability_jaccard_similarity():
    rng = random.Random(0)
    first, second, third = (generate_text(rng, 30) + " " for _ in range(3))
    texts = [
        first * 40 + second,
        first + second * 40,
        first * 9 + third,
        first + second,
        "short",
    ]
    bags = shingle_bags(pa.array(texts), 5)
    signature_matrix = signatures(bags, 8192)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            reference_shingle_weights(texts[i]), reference_shingle_weights(texts[j])
        )
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert (signature_matrix[i] == signature_matrix[j]).mean() == pytest.approx(
            expected, abs=0.025
        )


def test_signatures_are_independent_of_batching():
    rng = random.Random(1)
    bags = shingle_bags(
        pa.array([generate_text(rng, n_words) for n_words in (1, 7, 60, 9000)]), 5
    )
    assert signatures(bags, 192).tolist() == [
        signatures([bag], 192)[0].tolist() for bag in bags
    ]


@pytest.mark.parametrize("block_rows", [256, 6])
def test_near_duplicate_classes_match_brute_force(spark, block_rows):
    rng = random.Random(2)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(perturb_text(rng, edit_chain[-1], 2))
    texts = [
        *[perturb_text(rng, original, rng.randint(0, 4)) for _ in range(60)],
        *[
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}"
            for _ in range(30)
        ],
        *[generate_text(rng, rng.randint(1, 80)) for _ in range(20)],
        *edit_chain,
        *EDGE_CASE_TEXTS,
        original.upper(),
    ]
    rng.shuffle(texts)
    bags = [reference_shingle_weights(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if reference_similarity(bags[i], bags[j]) >= 0.8 - 1e-12
    ]

    config = SimilarityConfig(block_rows=block_rows)
    actual = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, texts), config)
    )

    assert {
        doc_id: row.class_id for doc_id, row in actual.items()
    } == find_connected_components(len(texts), edges)
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in actual.items())


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, ["a b", "a b", "A  b", "a b", "c"], [5, 5, -9, None, 6]
    )
    classes = sorted(map(tuple, near_duplicate_classes(docs_df).collect()))
    assert classes == [(-9, -9, True), (5, -9, False), (6, 6, True)]
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0
