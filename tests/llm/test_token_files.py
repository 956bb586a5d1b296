import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from fulfil.llm.queries import BYTE_TOKENIZER
from fulfil.llm.support.tables import tokenizer_file
from fulfil.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, out, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["\u180e", "\u200b"]
    pieces = [
        *whitespace,
        *[" ", " ", "\n", "it", "'s", "12", "é", "à", "…", "<|endoftext|>"] * 6,
    ]
    pieces += ["'", "ll", ".", "!", ",", "Z", "@", "[", "/"] * 3
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(pieces, k=12)) for _ in range(3000)],
        "2x",
        "2x",
    ]
    doc_ids = [None, *rng.sample(range(-9000, 9000), len(texts) - 3), 10**15, 10**15]

    docs_df = make_documents_df(spark, texts, doc_ids)
    manifest_df = write_token_files(docs_df, tokenizer_file(name), out, 0, 50_000)

    sorted_docs = sorted(
        zip(doc_ids, texts, strict=True), key=lambda row: (row[0] is not None, row[0])
    )
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_docs
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), token_ids, start in zip(
            sorted_docs, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert manifest_df.count() > 3
    assert (
        sorted(read_token_files(out).collect(), key=lambda row: row.start) == expected
    )


def test_small_vocabulary_is_bit_packed_and_supports_range_reads(spark, out, tmp_path):
    rng = np.random.default_rng(0)
    words = [letter * 40 for letter in "abcde"]
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(words)}, words[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    sequences = [rng.integers(0, 5, 2001) for _ in range(60)]
    docs_df = make_documents_df(
        spark,
        [
            " ".join(words[token_id] for token_id in token_ids)
            for token_ids in sequences
        ],
    )
    token_stream = np.concatenate([[*token_ids, 5] for token_ids in sequences])

    (manifest_entry,) = write_token_files(
        docs_df, tmp_path / "tiny.json", out, end_id=5
    ).collect()

    assert (out / "shards").size() < len(token_stream) * 3 / 8 + 2000
    with TokenShard((out / "shards").uri, manifest_entry.file) as shard:
        assert shard.width == 3 and len(shard.block_starts) > 2
        for start, stop in np.sort(rng.integers(0, len(token_stream) + 1, (50, 2))):
            assert np.array_equal(shard.ids(start, stop), token_stream[start:stop])
        assert shard.document(41).tolist() == [*sequences[41], 5]
        with pytest.raises(KeyError):
            shard.document(60)


def test_ignores_orphaned_files_from_failed_tasks(spark, out):
    (out / "shards" / "tokens-0000000-lost.bin").write_text("cut off")
    write_token_files(
        make_documents_df(spark, ["a"]), tokenizer_file(BYTE_TOKENIZER), out, 0
    )
    assert read_token_files(out, with_ids=False).drop("ids_crc32").collect() == [
        (0, 0, 2)
    ]


def test_empty_input_produces_no_shards(spark, out):
    assert write_token_files(
        make_documents_df(spark, []), tokenizer_file(BYTE_TOKENIZER), out, 0
    ).isEmpty()
    assert read_token_files(out).count() == 0
