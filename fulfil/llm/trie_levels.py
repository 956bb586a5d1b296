"""Array-file storage for Elias-Fano n-gram trie levels (Pibiri and Venturini, SIGIR 2017)."""

import numpy as np

from fulfil.llm.support.array_files import ArrayFile, ArrayWriter
from fulfil.llm.support.arrays import lengths_to_offsets, pack_bits, take_bits

# Probabilities are stored as -log10(p) in steps of 1/64, keeping the relative error below 2%.
STEPS_PER_DECADE = 64


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


class EliasFano:
    """A non-empty ascending sequence encoded in about 2 + log2(max / length) bits per value.

    The low bits are bit-packed and stay in the memory-mapped file. The high bits are unary-coded.
    Their select tables are precomputed on open because each shard serves millions of queries.
    """

    @staticmethod
    def write(file: ArrayWriter, name: str, values: np.ndarray) -> None:
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        unary = np.zeros((values[-1] >> low_width) + len(values) + 2, bool)
        unary[(values >> low_width) + np.arange(len(values))] = True
        file.append(f"{name}.high", np.packbits(unary))
        file.append(
            f"{name}.low", pack_bits(values & ((1 << low_width) - 1), low_width)
        )
        file.facts[name] = low_width

    def __init__(self, file: ArrayFile, name: str):
        self._width = file.facts[name]
        self._low = file.read(f"{name}.low")
        unary = np.unpackbits(file.read(f"{name}.high")).view(bool)
        self._high = np.cumsum(~unary, dtype=np.uint32)[unary]
        self._bucket_starts = lengths_to_offsets(
            np.append(np.bincount(self._high), 0)
        ).astype(np.uint32)

    def __len__(self) -> int:
        return len(self._high)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high_bits = self._high[positions].astype(np.int64)
        return high_bits << self._width | take_bits(self._low, self._width, positions)

    def successors(
        self,
        values: np.ndarray,
        start: np.ndarray | int = 0,
        stop: np.ndarray | None = None,
    ) -> np.ndarray:
        """Binary search ``[start, stop)`` for the position of the first element >= each value.

        The result is ``stop`` where no such element exists.
        """
        buckets = np.minimum(values >> self._width, len(self._bucket_starts) - 2)
        positions = self._bucket_starts[buckets].astype(np.int64).clip(start, stop)
        sizes = (
            self._bucket_starts[buckets + 1].astype(np.int64).clip(start, stop)
            - positions
        )
        active = np.flatnonzero(sizes)
        sizes = sizes[active]
        low_bits = values[active] & ((1 << self._width) - 1)
        while len(active):
            half, lower_bounds = sizes >> 1, positions[active]
            search_right = (
                take_bits(self._low, self._width, lower_bounds + half) < low_bits
            )
            positions[active] = lower_bounds + search_right * (half + 1)
            sizes = (sizes - search_right) >> 1
            remaining = np.flatnonzero(sizes)
            active = active[remaining]
            sizes = sizes[remaining]
            low_bits = low_bits[remaining]
        return positions


class TrieLevel:
    """One trie level, storing a word id and a quantised probability for each child node.

    Monotonic pointers map each parent index to its range of children. Each parent's word ids are
    offset past the last value of the previous range, so the whole level forms a single ascending
    sequence.
    """

    @staticmethod
    def write(
        file: ArrayWriter,
        name: str,
        parents: np.ndarray,
        word_ids: np.ndarray,
        probs: np.ndarray,
    ) -> None:
        """Write a level. Input must be sorted by parent and word id, and every parent needs a child."""
        pointers = lengths_to_offsets(np.bincount(parents))
        base_offsets = lengths_to_offsets(word_ids[pointers[1:] - 1] + 1)
        codes = quantise(probs)
        EliasFano.write(file, f"{name}.pointers", pointers)
        EliasFano.write(file, f"{name}.words", base_offsets[parents] + word_ids)
        file.facts[name] = int(codes.max()).bit_length()
        file.append(name, pack_bits(codes, file.facts[name]))

    def __init__(self, file: ArrayFile, name: str):
        self._pointers = EliasFano(file, f"{name}.pointers")
        self._words = EliasFano(file, f"{name}.words")
        self._width = file.facts[name]
        self._codes = file.read(name)

    def find(
        self, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (parent, word id) pairs and return the input and child indices of the matches."""
        start = self._pointers[parents]
        stop = self._pointers[parents + 1]
        targets = word_ids + np.where(
            start > 0, self._words[np.maximum(start - 1, 0)] + 1, 0
        )
        children = self._words.successors(targets, start, stop)
        in_range = np.flatnonzero(children < stop)
        matches = in_range[self._words[children[in_range]] == targets[in_range]]
        return matches, children[matches]

    def codes(self, children: np.ndarray) -> np.ndarray:
        return take_bits(self._codes, self._width, children)
