import hashlib
import random
from collections import Counter

import pytest
import sentencepiece

from fulfil.llm.queries import PIECE_MODEL
from fulfil.llm.sentence_pieces import PieceModel, decode, encode, round_trip
from fulfil.llm.support.tables import tokenizer_file
from tests.builders import read_input_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, sample_dir, model, library
):
    rng = random.Random(0)
    pieces = [*model.ids, *[" ", "▁", "\n", "𐀀", "=", "a", "<s>", " "] * 1000]
    texts = [
        *EDGE_CASE_TEXTS,
        *[row["text"] for row in read_input_rows(sample_dir, "documents")[:200]],
        *[
            " " * n_spaces + word
            for n_spaces in range(70)
            for word in ("", "the", "\n")
        ],
        *["".join(rng.choices(pieces, k=10)) for _ in range(3000)],
    ]
    actual = collect_by_id(round_trip(make_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        token_ids = [*library.encode(text or ""), library.eos_id()]
        digests = sha256(" ".join(map(str, token_ids))), sha256(
            library.decode(token_ids)
        )
        assert actual[doc_id] == (doc_id, len(token_ids), *digests, token_ids)


def test_decoding_arbitrary_token_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    piece_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" the"],
        model.ids["ing"],
    ]
    byte_ids = [model.byte_ids[byte] for byte in b" a\xc3\xa9\xe2\x96\x81\xf0\xff"]
    sequences = [
        rng.choices(piece_ids + byte_ids, k=rng.randrange(6)) for _ in range(3000)
    ]
    encoded_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, ids array<int>"
    ).coalesce(2)
    actual = collect_by_id(decode(encoded_df, model))
    assert [actual[doc_id].text for doc_id in range(len(sequences))] == [
        library.decode(token_ids) for token_ids in sequences
    ]


def test_handles_nulls_duplicates_and_empty_input(spark, model, library):
    encoded_df = encode(
        make_documents_df(spark, ["a", "a", None], [1, 1, None]), model, add_end=False
    )
    row_counts = Counter(
        (doc_id, tuple(token_ids)) for doc_id, token_ids in encoded_df.collect()
    )
    assert row_counts == {(1, tuple(library.encode("a"))): 2, (None, ()): 1}
    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert [row.text for row in decode(null_tokens_df, model).collect()] == ["", ""]
    assert round_trip(make_documents_df(spark, []), model).count() == 0
