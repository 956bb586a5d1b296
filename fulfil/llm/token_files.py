"""Store token ids in bit-packed binary shards with random access.

A dataset is a directory containing ``shards/``, whose files are range-partitioned by ``doc_id``,
and the Parquet table ``manifest``, which lists the shards and is written last. Ids use the minimum
bit width for the vocabulary. Each shard is an array file (see ``support.array_files``) containing:

- ``packed``: byte-aligned blocks of whole documents;
- ``block_bytes`` and ``block_starts``: the byte offset and token offset of each block;
- ``doc_ids`` and ``doc_starts``: the key and token offset of each document.

The last element of each offset array is the total length.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from fulfil.llm.support.array_files import ArrayFile, ArrayWriter
from fulfil.llm.support.arrays import (
    PADDING,
    append_to_runs,
    lengths_to_offsets,
    pack_bits,
    take_bits,
)
from fulfil.llm.support.tables import (
    num_partitions_for,
    materialize,
    text_bytes,
    select_texts,
)
from fulfil.llm.support.words import WordwiseEncoder, text_blocks
from fulfil.sources.files import read_table
from fulfil.sources.storage import Location

_TEXT_BYTES_PER_BLOCK = 4 << 20

# Lookup table for the second-to-last byte of every multi-byte UTF-8 whitespace character.
_INSIDE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class TokenShard(ArrayFile):
    """Random-access shard reader that reads only the bytes for the requested token ids."""

    def __init__(self, folder_uri: str, name: str):
        super().__init__(folder_uri, name)
        self.width = self.facts["bits_per_id"]
        self.block_bytes, self.block_starts = self.read("block_bytes"), self.read(
            "block_starts"
        )
        self.doc_ids, self.doc_starts = self.read("doc_ids"), self.read("doc_starts")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this shard."""
        if not 0 <= start <= stop <= self.block_starts[-1]:
            raise IndexError(f"the shard has no positions {start} to {stop}")
        chunks = [np.empty(0, np.int32)]
        block = np.searchsorted(self.block_starts, start, "right") - 1
        while start < stop:
            count = min(stop, self.block_starts[block + 1]) - start
            group_index, offset = divmod(start - self.block_starts[block], 8)
            start_byte = self.block_bytes[block] + group_index * self.width
            n_bytes = (offset + count) * self.width // 8 + PADDING
            packed = self.read("packed", start_byte, start_byte + n_bytes)
            chunks.append(
                take_bits(packed, self.width, np.arange(offset, offset + count))
            )
            start, block = start + count, block + 1
        return np.concatenate(chunks, dtype=np.int32)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching ``doc_id``."""
        n_null_keys = self.facts["keyless_documents"]
        index = n_null_keys + np.searchsorted(self.doc_ids[n_null_keys:], doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.doc_starts[index], self.doc_starts[index + 1])


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries between adjacent bytes.

    A word ends where a space or newline follows visible text, or punctuation follows an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_boundary = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    multibyte_indices = np.flatnonzero(is_boundary & (before >= 0x80))
    is_boundary[multibyte_indices] = ~_INSIDE_WIDE_SPACE[data[multibyte_indices - 1]]
    lowercase = before | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    return is_boundary | (is_letter & (after >= ord("!")) & (after <= ord("/")))


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and never cross a ``_word_ends`` boundary."""

    def is_plain_token(token: AddedToken) -> bool:
        token_bytes = np.frombuffer(token.content.encode(), np.uint8)
        return token.content.isascii() and not (
            token.lstrip
            or token.rstrip
            or token.single_word
            or _word_ends(token_bytes).any()
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(map(is_plain_token, tokenizer.get_added_tokens_decoder().values()))
    )


def _make_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token ids and per-text offsets."""

    def tokenize(text: str | tuple[str, ...]) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [text], is_pretokenized=not isinstance(text, str), add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = list(map(tokenize, texts.to_pylist()))
        return np.concatenate(ids_per_text), lengths_to_offsets(
            list(map(len, ids_per_text))
        )

    if not _splits_at_word_ends(tokenizer):
        return encode_texts
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate(list(map(tokenize, batched(words, 256))))
        word_starts = lengths_to_offsets([len(word.encode()) for word in words])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_starts)
        )

    return WordwiseEncoder(_word_ends, encode_words).encode


def _write_shard(
    writer: ArrayWriter,
    blocks: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
) -> tuple[int, int]:
    """Tokenize the blocks, write them to a shard, and return the document and token counts."""
    bit_width = max(end_id, *tokenizer.get_vocab().values(), 1).bit_length()
    encode = _make_encoder(tokenizer)
    doc_ids = []
    doc_lengths = []
    block_sizes = []
    n_null_keys = 0
    for block in blocks:
        ids, offsets = append_to_runs(*encode(block["text"]), end_id)
        packed = pack_bits(ids, bit_width)
        writer.append("packed", packed)
        block_sizes.append(len(packed))
        doc_lengths.append(np.diff(offsets))
        doc_ids.append(block["doc_id"].fill_null(0).to_numpy().copy())
        n_null_keys += block["doc_id"].null_count
    doc_starts = lengths_to_offsets(np.concatenate(doc_lengths))
    writer.append("block_bytes", lengths_to_offsets(block_sizes))
    writer.append(
        "block_starts", lengths_to_offsets([lengths.sum() for lengths in doc_lengths])
    )
    writer.append("doc_ids", np.concatenate(doc_ids))
    writer.append("doc_starts", doc_starts)
    writer.facts.update(
        bits_per_id=bit_width, end_id=end_id, keyless_documents=n_null_keys
    )
    return len(doc_starts) - 1, int(doc_starts[-1])


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str | Path,
    target: Location,
    end_id: int,
    text_bytes_per_shard: int = 64 << 20,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the shards, and return the manifest.

    ``target`` must not already contain a dataset. The manifest columns are ``shard``, ``file``,
    ``first_doc_id``, ``n_docs``, ``n_tokens`` and ``start`` (the shard's global token offset).
    Null text is treated as empty and encoded as just ``end_id``. Rows are not deduplicated. They
    are sorted by ``doc_id`` (nulls first), then by ``text``. Empty input produces no shards.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    shards_uri = (target / "shards").uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, _TEXT_BYTES_PER_BLOCK)
        if (first_block := next(blocks, None)) is None:
            return
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        partition_id = TaskContext.get().partitionId()
        with ArrayWriter(shards_uri, f"tokens-{partition_id:07d}") as writer:
            n_docs, n_tokens = _write_shard(
                writer, chain([first_block], blocks), tokenizer, end_id
            )
        yield pa.record_batch(
            {
                "shard": [partition_id],
                "file": [writer.name],
                "first_doc_id": first_block["doc_id"][:1],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    texts = select_texts(docs)
    shards = (
        texts.repartitionByRange(
            num_partitions_for(text_bytes(texts), text_bytes_per_shard), "doc_id"
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "shard long, file string, first_doc_id long, n_docs long, n_tokens long",
        )
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return materialize(
        shards.withColumn("start", running_total - F.col("n_tokens")),
        target / "manifest",
    )


def read_token_files(source: Location, with_ids: bool = True) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum is computed over its ids as
    little-endian 32-bit integers. Pass ``with_ids=False`` to omit ``ids``, e.g. to audit the files.
    """
    shards_uri = (source / "shards").uri

    def read_documents(
        shard: TokenShard, shard_offset: int
    ) -> Iterator[pa.RecordBatch]:
        for first_doc, stop_doc in pairwise(
            np.searchsorted(shard.doc_starts, shard.block_starts)
        ):
            doc_starts = shard.doc_starts[first_doc : stop_doc + 1]
            ids, offsets = (
                shard.ids(doc_starts[0], doc_starts[-1]),
                doc_starts - doc_starts[0],
            )
            null_mask = (
                np.arange(first_doc, stop_doc) < shard.facts["keyless_documents"]
            )
            columns = {
                "doc_id": pa.array(shard.doc_ids[first_doc:stop_doc], mask=null_mask),
                "start": shard_offset + doc_starts[:-1],
                "n_tokens": np.diff(doc_starts),
                "ids_crc32": [
                    zlib.crc32(ids[a:b].astype("<u4")) for a, b in pairwise(offsets)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), ids
                )
            yield pa.record_batch(columns)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(shards_uri, entry["file"]) as shard:
                yield from read_documents(shard, entry["start"])

    manifest = read_table(source / "manifest")
    repartitioned = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return repartitioned.mapInArrow(
        read_shards, f"{schema}, ids array<int>" if with_ids else schema
    )
