"""SentencePiece BPE encoding (dynamic programming over prefixes) and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's concatenated text returns the same two pieces. Each prefix of a
word therefore has exactly one valid last piece. An Aho-Corasick automaton finds the pieces ending
at each position, the compatibility check selects the one that can follow the preceding prefix, and
backtracking recovers the token IDs. The sentencepiece library is only used to load the model.

Encoding and decoding are both narrow transformations and need no shuffle.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.arrays import append_to_runs, lengths_to_offsets
from fulfil.llm.support.tables import select_texts
from fulfil.llm.support.words import WordwiseEncoder, text_blocks

Batches = Iterable[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_SPACE_MARKER = "▁"
_IDS_PER_STEP = 1 << 18
# Python escapes each invalid UTF-8 byte as a lone surrogate; SentencePiece emits U+FFFD.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces use literal spaces instead of space markers."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model, rejecting any that normalizes text beyond adding a leading space."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids, byte_ids, surfaces = {}, [], []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                byte_ids.append(token_id)
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[piece] = token_id
                surfaces.append(piece.encode())
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        model = cls(ids, scores, byte_ids, surfaces, processor.eos_id())
        sample_text = "Unbelievably  ﬁne\tＡ 12 "
        if (
            len(byte_ids) != 256
            or any(" " in piece.lstrip(" ") for piece in ids)
            or not set("".join(ids)) <= ids.keys()
            or _PrefixTable(model).encode(f" {sample_text}")
            != processor.encode(sample_text)
        ):
            raise ValueError(
                f"{path} is not a byte-fallback BPE model without normalisation"
            )
        return model


class _PrefixTable:
    """BPE encoder for words. Out-of-vocabulary characters are compatible with any neighbor."""

    _MAX_PAIRS = 500_000

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            # The dict caches this piece's compatibility with each preceding piece.
            self._automaton.add_word(piece, (piece, len(piece), {}))
        self._automaton.make_automaton()
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._pairs = 0

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each merge state of a piece."""
        if piece not in self._histories:
            symbols, states = list(piece), []
            while not states or states[-1][0] > -math.inf:
                scores = [
                    self._model.scores.get(a + b, -math.inf)
                    for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                states.append((best_score, symbols[0], symbols[-1]))
                if scores:
                    index = scores.index(best_score)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = states
        return self._histories[piece]

    def _compatible(self, left: str | None, right: str) -> bool:
        """Replay both pieces' merges in BPE order and check that no cross-boundary merge wins."""
        right_states = self._history(right)
        if right_states[-1][1] != right:
            return False
        if left is None:
            return True
        left_states, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._model.scores.get(tail + head, -math.inf)
            # Break ties in favor of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _remember(self, cache: dict, left: str | None, right: str) -> bool:
        self._pairs += 1
        if self._pairs % self._MAX_PAIRS == 0:
            for _, _, piece_cache in self._automaton.values():
                piece_cache.clear()
        cache[left] = self._compatible(left, right)
        return cache[left]

    def encode(self, word: str) -> list[int]:
        # last_piece[i] is the last piece of word[: i + 1]; the extra entry is for the empty prefix.
        last_piece: list[str | None] = [None] * (len(word) + 1)
        for end, (piece, length, cache) in self._automaton.iter(word):
            if last_piece[end] is None:
                left = last_piece[end - length]
                is_compatible = cache.get(left)
                if is_compatible or (
                    is_compatible is None and self._remember(cache, left, piece)
                ):
                    last_piece[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            if piece := last_piece[end]:
                ids.append(self._model.ids[piece])
                end -= len(piece)
            else:
                ids.extend(
                    self._model.byte_ids[byte] for byte in word[end].encode()[::-1]
                )
                end -= 1
        return ids[::-1]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for word in words:
            ids += self.encode(word)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(offsets)


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return is_space[1:] & ~is_space[:-1]


def _with_leading_space(texts: pa.Array) -> pa.Array:
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
    )
    return pc.if_else(pc.equal(texts, ""), texts, prefixed)


def _encode_blocks(model: PieceModel, add_end: bool, batches: Batches) -> Batches:
    encoder = WordwiseEncoder(_word_boundaries, _PrefixTable(model).encode_words)
    for block in text_blocks(batches):
        ids, offsets = encoder.encode(_with_leading_space(block["text"]))
        if add_end:
            ids, offsets = append_to_runs(ids, offsets, model.end_id)
        id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": id_lists})


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(_INVALID_BYTES)


def _decode_blocks(model: PieceModel, batches: Batches) -> Batches:
    surfaces = pa.array(model.surfaces, pa.large_binary())
    byte_lengths = pc.binary_length(surfaces).to_numpy()
    is_word_start = np.zeros(len(surfaces) + 1, bool)
    is_word_start[
        [token_id for piece, token_id in model.ids.items() if piece[0] == " "]
    ] = True

    def detokenize(id_lists: pa.ListArray, lengths: np.ndarray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(model.end_id).to_numpy()
        buffer = memoryview(surfaces.take(ids).buffers()[2])
        token_offsets = lengths_to_offsets(byte_lengths[ids])
        bounds = token_offsets[lengths_to_offsets(lengths)]
        first_ids = np.append(ids, -1)[
            np.searchsorted(token_offsets, bounds[:-1], "right") - 1
        ]
        # Split at control tokens, which a multi-byte character cannot span.
        splits = token_offsets[:-1][byte_lengths[ids] == 0].tolist()
        for start, stop in zip(
            bounds[:-1] + is_word_start[first_ids], bounds[1:], strict=True
        ):
            interior = splits[bisect_right(splits, start) : bisect_left(splits, stop)]
            yield "".join(
                _decode_utf8(buffer[a:b]) for a, b in pairwise([start, *interior, stop])
            )

    for batch in batches:
        lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(lengths)[:-1] // _IDS_PER_STEP, return_index=True
        )
        for start, stop in pairwise([*starts, len(batch)]):
            block = batch[start:stop]
            texts = pa.array(detokenize(block["ids"], lengths[start:stop]), pa.string())
            yield block.append_column("text", texts)


def encode(docs: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id`` and ``ids``.

    Null text is treated as empty, and empty text yields only the EOS token (if ``add_end`` is set).
    Duplicate rows and null ``doc_id`` values are preserved. Other columns are ignored.
    """
    return select_texts(docs).mapInArrow(
        partial(_encode_blocks, model, add_end), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token IDs and return ``doc_id``, ``ids`` and ``text``.

    Control tokens, null IDs and null lists decode to an empty string. Each invalid UTF-8 byte is
    replaced with U+FFFD, and out-of-vocabulary IDs raise an error.
    """
    df = encoded_df.select(
        encoded_df["doc_id"].cast("long"), encoded_df["ids"].cast("array<int>")
    )
    return df.mapInArrow(partial(_decode_blocks, model), _DECODED_SCHEMA)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode each row, returning ``doc_id``, ``n_tokens``, two digests and ``ids``.

    ``ids_sha256`` hashes the space-separated decimal IDs, and ``decoded_sha256`` the decoded text.
    """

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_blocks(model, _encode_blocks(model, True, batches))

    decoded_df = select_texts(docs).mapInArrow(encode_and_decode, _DECODED_SCHEMA)
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )
