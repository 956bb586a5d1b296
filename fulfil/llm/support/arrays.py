"""NumPy helpers for ragged arrays, hashing and fixed-width bit fields."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Fields are read as unaligned 64-bit words, so packed data ends with this many padding bytes.
PADDING = 8


def hash64(values: np.ndarray) -> np.ndarray:
    """Return the unsigned 64-bit SplitMix64 hash of each integer."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def hash_bucket(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    return (hash64(values) >> 1).view(np.int64) % num_buckets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def append_to_runs(
    values: np.ndarray, offsets: np.ndarray, end_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_value`` to every run and return the new values and offsets."""
    return np.insert(values, offsets[1:], end_value), offsets + np.arange(len(offsets))


def previous_in_runs(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one within each run, padding with ``fill_value``. Runs must be non-empty."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack values into ``width`` bits each (at most 57), with value ``i`` at bit ``i * width``."""
    num_groups = -(-len(values) // 8)
    lanes = np.zeros((num_groups, 8), np.uint64)
    lanes.reshape(-1)[: len(values)] = values
    # Eight values fill exactly ``width`` bytes, so each of the eight lanes has a constant shift.
    packed = np.zeros((num_groups, width + PADDING), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            lanes[:, lane] << shift
        )
    return np.concatenate([packed[:, :width].reshape(-1), np.zeros(PADDING, np.uint8)])


def take_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Unpack the values at ``indices`` from the output of ``pack_bits``."""
    words = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)
    bit_offsets = indices.astype(np.int64, copy=False) * width
    return (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)
