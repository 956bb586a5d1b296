import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fulfil.llm import kneser_ney
from fulfil.llm.quality import QualityRule, classify_quality
from fulfil.llm.queries import trusted_ids
from fulfil.llm.support.tables import read_input_table
from tests.builders import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

SHAPES = ("isdigit", "islower", "istitle", "isupper", "isalnum")


def split(text):
    return re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\t-\r ]+", text or "")


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        token_counts = Counter(token for text in texts for token in split(text))
        self.order = order
        self.known = {token for token, n in token_counts.items() if n > 1}
        self.rare = len(token_counts) - len(self.known)
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = (0, *kneser_ney.discounts(n[1], n[2], n[3], n[4]))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        raw_tokens = split(text)
        tokens = ["<start>"] * (self.order - 1)
        for i, token in enumerate(raw_tokens):
            is_repeated_bigram = (
                i > 2 and raw_tokens[i - 1 : i + 1] == raw_tokens[i - 3 : i - 1]
            )
            if is_repeated_bigram or (i and token == raw_tokens[i - 1]):
                token = ("echo",)
            elif token not in self.known:
                token = (
                    next(
                        (shape for shape in SHAPES if getattr(token, shape)()), "other"
                    ),
                )
            tokens.append(token)
        return list(zip(*([*tokens, "<end>"][start:] for start in range(self.order))))

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.known) + 8)
        )
        if not (counts := self.after[context]):
            return lower_order_prob
        discounts = self.discounts[len(context) + 1]
        total_discount = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            counts[token]
            - discounts[min(counts[token], 3)]
            + total_discount * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        ngram_counts = Counter(self.ngrams(text))
        log_likelihood = 0
        for (*context, token), count in ngram_counts.items():
            class_size = self.rare + 1 if isinstance(token, tuple) else 1
            log_likelihood += count * math.log(
                self.probability(tuple(context), token) / class_size
            )
        return math.exp(-log_likelihood / ngram_counts.total())


@pytest.mark.parametrize("order", [2, 4])
def test_perplexities_match_reference_model(spark, out, order):
    rng = random.Random(0)
    training_texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(80)] + [
        "",
        None,
    ]
    texts = [
        *training_texts[:5],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200),
        "UNSEEN Words 42 miXed ### a b a b",
    ]
    reference = ReferenceKneserNey(training_texts, order)

    model = kneser_ney.train(
        make_documents_df(spark, training_texts), out, order, shard_count=3
    )
    actual = collect_by_id(
        kneser_ney.perplexities(make_documents_df(spark, texts), model)
    )

    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_tokens == len(split(text)) + 1
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-5
        )
    vocabulary = [
        *reference.known,
        "<end>",
        *[(shape,) for shape in (*SHAPES, "other", "echo")],
    ]
    context = reference.ngrams(training_texts[0])[-1][:-1]
    assert sum(
        reference.probability(context, token) for token in vocabulary
    ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 30, 15) == pytest.approx((0.5, 1.1, 2.0))
    assert kneser_ney.discounts(100, 0, 0, 0) == (0.5, 1.0, 1.5)


def test_predicts_held_out_labels_with_per_language_thresholds(spark, sample_dir):
    trusted_ids_df = trusted_ids(spark, sample_dir).filter("doc_id % 4 > 0")
    docs_df = read_input_table(spark, sample_dir, "documents")
    actual = collect_by_id(
        classify_quality(docs_df, trusted_ids_df, QualityRule(min_trusted=5))
    )
    labels = read_input_rows(sample_dir, "labels")
    held_out_labels = [row for row in labels if row["doc_id"] % 4 == 0]
    high_quality_predictions = [
        actual[row["doc_id"]].kept for row in held_out_labels if row["quality"]
    ]
    low_quality_predictions = [
        actual[row["doc_id"]].kept for row in labels if not row["quality"]
    ]
    assert sum(high_quality_predictions) >= 0.99 * len(high_quality_predictions) > 50
    assert sum(low_quality_predictions) <= 0.05 * len(low_quality_predictions)
    thresholds = {(row.lang, row.max_perplexity) for row in actual.values()}
    assert len(thresholds) == len({threshold for _, threshold in thresholds}) == 4


def test_keeps_each_document_once_when_trusted_set_is_empty(spark):
    docs_df = make_documents_df(
        spark, ["a", "a", None, "###"], [1, 1, 2, None], ["en", "en", None, "xx"]
    )
    classified_df = classify_quality(docs_df, docs_df.limit(0)).drop("perplexity")
    assert sorted(classified_df.collect()) == [
        (1, "en", 4, None, True),
        (2, None, 1, None, True),
    ]
