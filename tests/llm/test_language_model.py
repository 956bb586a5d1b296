import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fulfil.llm import language_model
from fulfil.llm.language_model import LanguageModelConfig
from fulfil.llm.ngram_shards import distinct_rows
from fulfil.llm.queries import language_model_scores
from fulfil.llm.support import tables
from fulfil.llm.support.array_files import ArrayFile, ArrayWriter
from fulfil.llm.trie_levels import EliasFano
from fulfil.sources.files import write_table
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

END_TOKEN = ""


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END_TOKEN]


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        self.after = defaultdict(Counter)
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        for _ in range(order - 1):
            for *context, word in ngrams:
                self.after[tuple(context)][word] += 1
            ngrams = [ngram[1:] for ngram in set(ngrams)]
        self.mass = self.words.total() + 0.1 * (len(self.words) + 1)

    def ngrams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + reference_tokenize(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def backoff(self, context):
        return self.discount * len(self.after[context]) / self.after[context].total()

    def probability(self, context, word):
        if not context:
            return (self.words[word] + 0.1) / self.mass
        discounted_prob = (self.after[context][word] - self.discount) / self.after[
            context
        ].total()
        return discounted_prob + self.backoff(context) * self.probability(
            context[1:], word
        )

    def quantised(self, context, word):
        if context and word not in self.after[context]:
            backoff_weight = (
                round(64 * math.log10(self.backoff(context)))
                if self.after[context]
                else 0
            )
            return backoff_weight / 64 + self.quantised(context[1:], word)
        return round(64 * math.log10(self.probability(context, word))) / 64


@pytest.mark.parametrize(
    "chosen",
    [
        LanguageModelConfig(),
        LanguageModelConfig(tokens_per_shard=4000),
        LanguageModelConfig(order=4, tokens_per_shard=9000),
        LanguageModelConfig(order=2, tokens_per_shard=2000, max_fan_out=2),
    ],
    ids=["one shard", "spread contexts", "order 4", "through hubs"],
)
def test_scores_match_reference_model_regardless_of_sharding(spark, out, chosen):
    rng = random.Random(1)
    training_texts = (
        [generate_text(rng, rng.randint(1, 200)) for _ in range(120)]
        + EDGE_CASE_TEXTS
        + ["É É"] * 2
    )
    texts = training_texts[100:] + [
        generate_text(rng, 3000),
        "never seen before",
        "é É x\x0by",
    ]
    reference = ReferenceModel(training_texts, chosen.order, chosen.discount)

    manifest = language_model.train(
        make_documents_df(spark, training_texts), out, chosen
    ).collect()
    scores = collect_by_id(language_model.score(make_documents_df(spark, texts), out))

    assert sum(shard.n_ngrams for shard in manifest) == sum(
        map(len, reference.after.values())
    )
    assert (len(manifest) > 1) == (chosen != LanguageModelConfig())
    assert len(scores) == len(texts)
    for doc_id, text in enumerate(texts):
        actual, tokens, ngram_counts = (
            scores[doc_id],
            reference_tokenize(text),
            Counter(reference.ngrams(text)),
        )
        assert actual.n_tokens == len(tokens)
        assert actual.n_known == sum(token in reference.words for token in tokens)
        assert actual.train_tokens == reference.words.total()
        unigram_score = sum(
            math.log10(reference.probability((), token)) for token in tokens
        )
        assert actual.base_score == pytest.approx(unigram_score)
        assert actual.score == sum(
            n * reference.quantised(ngram[:-1], ngram[-1])
            for ngram, n in ngram_counts.items()
        )


def test_shards_stay_balanced_with_skewed_word_frequencies(spark, out):
    texts = [
        " ".join(f"w{doc_id}x{position} the" for position in range(150))
        for doc_id in range(60)
    ]
    manifest_df = language_model.train(
        make_documents_df(spark, texts), out, LanguageModelConfig(tokens_per_shard=1000)
    )
    sizes = [shard.n_ngrams for shard in manifest_df.collect()]
    assert len(sizes) > 15 and max(sizes) < 1.3 * sum(sizes) / len(sizes)


def test_scores_corpus_much_larger_than_training_set(spark, out):
    rng = random.Random(2)
    texts = [generate_text(rng, 100) for _ in range(200)]
    reference = ReferenceModel(texts[:3], 3, 0.9)
    language_model.train(
        make_documents_df(spark, texts[:3]),
        out,
        LanguageModelConfig(tokens_per_shard=100),
    )
    scores = collect_by_id(language_model.score(make_documents_df(spark, texts), out))
    expected = [
        sum(
            reference.quantised(ngram[:-1], ngram[-1])
            for ngram in reference.ngrams(text)
        )
        for text in texts
    ]
    assert [scores[doc_id].score for doc_id in range(200)] == expected


def test_handles_null_ids_duplicates_and_empty_input(spark, out):
    empty_df = make_documents_df(spark, [])
    assert language_model.train(empty_df, out).count() == 0
    assert language_model.score(empty_df, out).count() == 0
    scores_df = language_model.score(
        make_documents_df(spark, ["a b", "a b", None], [7, 7, None]), out
    )
    expected = {(7, 3, 0, 0, 0, 0): 2, (None, 1, 0, 0, 0, 0): 1}
    assert Counter(map(tuple, scores_df.collect())) == expected


def test_training_avoids_unnecessary_shuffles(spark, out, monkeypatch):
    shuffle_counts = {}

    def record_shuffles_and_write(df, target):
        shuffle_counts[target.name] = get_query_plan(df).count(") Exchange")
        return write_table(df, target)

    monkeypatch.setattr(tables, "write_table", record_shuffles_and_write)
    language_model.train(make_documents_df(spark, ["a b c", "b c d"]), out)
    assert shuffle_counts["word-counts"] == 0
    assert [
        shuffle_counts[name] for name in ("word-ids", "ids", "totals", "manifest")
    ] == [1] * 4


@pytest.mark.parametrize("rows", [0, 1, 60])
def test_scores_from_stored_token_ids_match_scores_from_text(spark, out, rows):
    rng = random.Random(3)
    texts = [
        *[generate_text(rng, 30) for _ in range(40)],
        *EDGE_CASE_TEXTS,
        "no id",
        None,
    ][:rows] * 2
    doc_ids = [*range(40 + len(EDGE_CASE_TEXTS)), None, None][:rows] * 2
    docs_df = write_table(
        make_documents_df(spark, texts, doc_ids), out / "documents.parquet"
    )

    scores_df = language_model_scores(spark, out.path, (out / "model").path)

    actual = scores_df.drop("held_out").collect()
    assert len(actual) == len(texts)
    assert Counter(actual) == Counter(
        language_model.score(docs_df, out / "model").collect()
    )
    if rows > 1:
        assert {row.held_out for row in scores_df.collect()} == {False, True, None}


@settings(max_examples=60, deadline=None)
@given(
    gaps=st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=200),
    probes=st.lists(st.integers(0, 2**50), max_size=20),
)
def test_elias_fano_indexing_and_search_match_numpy(tmp_path_factory, gaps, probes):
    values = np.cumsum(gaps)
    dir_uri = tmp_path_factory.mktemp("trie").as_uri()
    with ArrayWriter(dir_uri, "values") as writer:
        EliasFano.write(writer, "values", values)
    encoded = EliasFano(ArrayFile(dir_uri, writer.name), "values")
    search_values = np.array([*values, *(values + 1), 0, *probes])
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successors(search_values).tolist()
        == np.searchsorted(values, search_values).tolist()
    )


def test_elias_fano_is_compact(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(0, 128, 100_000))
    with ArrayWriter(tmp_path.as_uri(), "values") as writer:
        EliasFano.write(writer, "values", values)
    assert (tmp_path / writer.name).stat().st_size * 8 < len(values) * (
        2.1 + math.log2(64)
    )


def test_distinct_rows_sorts_ids_too_large_for_single_sort_key():
    columns = np.random.default_rng(0).integers(0, 4, (3, 500)) << 38
    distinct, inverse_indices = distinct_rows(list(columns))
    assert list(zip(*distinct)) == sorted(set(zip(*columns)))
    assert (np.array(distinct)[:, inverse_indices] == columns).all()
