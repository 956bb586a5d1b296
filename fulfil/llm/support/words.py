"""Split Arrow text batches into words without allocating a Python object per occurrence."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from fulfil.llm.support.arrays import lengths_to_offsets, concat_ranges
from fulfil.llm.support.memory import release_memory

BLOCK_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20

# Byte class lookup table: 0 is a delimiter, and a word is a run of bytes of the same nonzero class.
WHITESPACE_BYTE_KINDS = np.ones(256, np.uint8)
WHITESPACE_BYTE_KINDS[list(b"\t\n\v\f\r ")] = 0


class DictionaryEncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return hashes.view(np.int64)


def text_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield evenly sized row slices, each within ``max_bytes`` of text excluding its last row."""
    release_memory()
    for batch in batches:
        _, offsets = utf8_buffers(batch[column])
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
        )
        row_splits = np.unique(
            np.append(np.searchsorted(offsets, target_offsets), len(batch))
        )
        for start, stop in pairwise(row_splits):
            yield batch.slice(start, stop - start)
    release_memory()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _split_positions(is_boundary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each byte offset ``i`` where a text starts or ends, or ``is_boundary[i - 1]`` is set."""
    split_mask = np.zeros(offsets[-1] + 1, bool)
    split_mask[1:-1] = is_boundary
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


def split_words(
    texts: pa.Array, byte_kinds: np.ndarray = WHITESPACE_BYTE_KINDS
) -> DictionaryEncodedWords:
    data, offsets = utf8_buffers(texts)
    kinds = np.frombuffer(data.tobytes().translate(byte_kinds), np.uint8)
    splits = _split_positions(kinds[1:] != kinds[:-1], offsets)
    is_word = kinds[splits[:-1]] != 0
    encoded = _strings_from_buffers(
        data[kinds != 0], lengths_to_offsets(np.diff(splits)[is_word])
    ).dictionary_encode()
    word_offsets = np.searchsorted(splits[:-1][is_word], offsets)
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_offsets
    )


class WordwiseEncoder:
    """Encodes texts, caching token IDs so that each distinct word is tokenized only once.

    ``find_boundaries`` returns a mask over adjacent byte pairs that is true where no token can span
    the pair. ``encode_words`` returns the concatenated token IDs of a list of words and the token
    count per word. The cache is cleared when it exceeds its size limit.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ):
        self._boundaries = find_boundaries
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = utf8_buffers(texts)
        splits = _split_positions(self._boundaries(data), offsets)
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, _strings_from_buffers(data, splits)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        if len(self._words) > num_cached:
            ids, lengths = self._encode_words(self._words[num_cached:].to_pylist())
            self._ids = np.concatenate([self._ids, ids], dtype=np.int32)
            self._lengths = np.concatenate([self._lengths, lengths], dtype=np.int32)
        codes = encoded.indices.to_numpy()[num_cached:]
        lengths = self._lengths[codes]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[codes], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)]
