"""Weighted word shingling, probability Jaccard similarity and ProbMinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fulfil.llm.support.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    hash64,
)
from fulfil.llm.support.words import split_words

_ARRIVALS_PER_ROUND = 1 << 19


class ShingleBag(NamedTuple):
    """The sorted distinct shingle hashes of a text, each weighted by 1 + ln(count)."""

    shingles: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: pa.Array, shingle_size: int) -> list[ShingleBag]:
    """Build a shingle bag for each text from its lowercased, whitespace-delimited words.

    A text with fewer than ``shingle_size`` words, including an empty text, produces one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.hashes().view(np.uint64)[
        words.codes
    ]
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        hashes = hash64(hashes ^ padded[position : position + len(hashes)])
    bags = []
    for start, stop in zip(offsets[:-1], offsets[1:] - shingle_size + 1, strict=True):
        shingles, counts = np.unique(hashes[start:stop], return_counts=True)
        bags.append(ShingleBag(shingles, 1 + np.log(counts)))
    return bags


def probability_jaccard(a: ShingleBag, b: ShingleBag) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(a_j / a_i, b_j / b_i)``.

    Without repeated shingles this equals the standard Jaccard similarity. Sorting by ``a_j / b_j``
    splits each inner sum into a prefix where the ``b`` term is the maximum and a suffix where the
    ``a`` term is.
    """
    b_indices = np.minimum(np.searchsorted(b.shingles, a.shingles), len(b.shingles) - 1)
    is_shared = b.shingles[b_indices] == a.shingles
    a_shared = a.weights[is_shared]
    b_shared = b.weights[b_indices[is_shared]]
    order = np.argsort(a_shared / b_shared)
    a_shared = a_shared[order]
    b_shared = b_shared[order]
    a_suffix_sums = a.weights.sum() - np.cumsum(a_shared)
    b_prefix_sums = b.weights.sum() - b_shared.sum() + np.cumsum(b_shared)
    return float(np.sum(1 / (a_suffix_sums / a_shared + b_prefix_sums / b_shared)))


def signatures(bags: list[ShingleBag], num_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature row per bag (Ertl, 2020).

    The collision probability of a register equals the bags' probability Jaccard similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A register stores the shingle that arrives first.
    Sampling stops for a shingle once its arrival time passes the maximum across its bag's
    registers, since it can no longer update any of them. Most shingles of a long text therefore
    sample one or two arrivals instead of one per register.
    """
    shingles, weights = (np.concatenate(parts) for parts in zip(*bags, strict=True))
    bag_ids = offsets_to_run_ids(
        lengths_to_offsets([len(bag.shingles) for bag in bags])
    ).astype(np.int64)
    min_times = np.full(len(bags) * num_registers, np.inf)
    register_values = np.zeros(len(min_times), np.uint64)
    last_times = np.zeros(len(shingles))
    num_sampled = 0
    while len(shingles):
        batch_size = max(1, min(num_sampled // 2, _ARRIVALS_PER_ROUND // len(shingles)))
        seed_offsets = (
            np.arange(num_sampled, num_sampled + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        random_bits = hash64(shingles + seed_offsets)
        interarrival_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        )
        interarrival_times[0] += last_times
        arrival_times = np.cumsum(interarrival_times, axis=0)
        slots = bag_ids * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        is_min = min_times[slots] == arrival_times
        register_values[slots[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]
        is_active = (
            arrival_times[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[bag_ids]
        )
        shingles = shingles[is_active]
        weights = weights[is_active]
        bag_ids = bag_ids[is_active]
        last_times = arrival_times[-1][is_active]
        num_sampled = num_sampled + batch_size
    return register_values.reshape(-1, num_registers)
