"""Count smoothing, trie serialization and trie lookup for one shard of the n-gram model.

N-grams are stored as a list of id columns: the context, most recent word first, followed by the
predicted word. The trie has two levels per context length. ``contexts`` extends a shorter context
by one preceding word and stores backoff weights; ``successors`` stores the words observed after a
context with their interpolated probabilities. Zero-count n-grams do not affect probabilities; they
only register their contexts in the shard.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from fulfil.llm.support.array_files import ArrayFile, ArrayWriter
from fulfil.llm.support.arrays import offsets_to_run_ids, hash64
from fulfil.llm.trie_levels import TrieLevel, quantise
from fulfil.llm.word_ids import UNKNOWN_ID

Columns = Sequence[np.ndarray]
Unigram = Callable[[np.ndarray], np.ndarray]


def _sort_key(columns: Columns) -> np.ndarray:
    """Encode each row as a single integer key that preserves lexicographic order."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max()) + 1
        if (int(key.max()) + 1) * radix > 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    return key


def distinct_rows(columns: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct rows and the inverse index mapping each input row to them."""
    keys, inverse = np.unique(_sort_key(columns), return_inverse=True)
    source_rows = np.empty(len(keys), np.int64)
    source_rows[inverse] = np.arange(len(inverse))
    return [column[source_rows] for column in columns], inverse


def sum_ngram_counts(
    ngrams: Columns, counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the columns of the distinct n-grams, followed by their total counts."""
    distinct_ngrams, inverse = distinct_rows(ngrams)
    return [*distinct_ngrams, np.bincount(inverse, counts).astype(np.int64)]


def run_starts(columns: Columns) -> np.ndarray:
    is_boundary = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(np.append(True, is_boundary))


class NgramCounts(NamedTuple):
    """Sorted n-grams of one order, with each context's start row, total and successor count."""

    ngrams: Columns
    counts: np.ndarray
    shorter: np.ndarray | None
    starts: np.ndarray
    totals: np.ndarray
    successors: np.ndarray

    def contexts(self) -> Columns:
        return [column[self.starts] for column in self.ngrams[:-1]]


def row_hashes(columns: Columns) -> np.ndarray:
    return reduce(
        lambda acc, ids: hash64(acc ^ ids).view(np.int64), columns, np.int64(0)
    )


def count_all_orders(ngrams: Columns, counts: np.ndarray) -> list[NgramCounts]:
    """Return counts for each order from bigrams up, using continuation counts below the highest."""
    lower_orders, suffix_indices = [], None
    if len(ngrams) > 2:
        suffixes, suffix_indices = distinct_rows([*ngrams[:-2], ngrams[-1]])
        lower_orders = count_all_orders(
            suffixes, np.bincount(suffix_indices, counts > 0).astype(np.int64)
        )
    starts = run_starts(ngrams[:-1])
    context_stats = np.add.reduceat(counts, starts), np.add.reduceat(counts > 0, starts)
    return [
        *lower_orders,
        NgramCounts(ngrams, counts, suffix_indices, starts, *context_stats),
    ]


def write_trie(
    file: ArrayWriter, orders: list[NgramCounts], discount: float, unigram: Unigram
) -> None:
    probabilities = None
    for length, order in enumerate(orders, 1):
        words = order.ngrams[-1]
        contexts = order.contexts()
        context_ids = offsets_to_run_ids(np.append(order.starts, len(words)))
        totals = np.maximum(order.totals, 1)
        backoffs = np.where(order.totals > 0, discount * order.successors / totals, 1)
        lower_order_probs = (
            probabilities[order.shorter] if length > 1 else unigram(words)
        )
        discounted_probs = np.maximum(order.counts - discount, 0) / totals[context_ids]
        probabilities = discounted_probs + backoffs[context_ids] * lower_order_probs
        parent_starts = run_starts(contexts[:-1]) if length > 1 else [0]
        parent_ids = offsets_to_run_ids(np.append(parent_starts, len(backoffs)))
        TrieLevel.write(file, f"contexts{length}", parent_ids, contexts[-1], backoffs)
        TrieLevel.write(file, f"successors{length}", context_ids, words, probabilities)


class BackoffStep(NamedTuple):
    """Each query's context node (-1 if not found) and backoff cost at one context length."""

    nodes: np.ndarray
    backoffs: np.ndarray


class Trie:
    def __init__(self, file: ArrayFile | None, order: int):
        """Load the trie from ``file``, or create an empty trie if it is ``None``."""
        self._levels = [
            (
                TrieLevel(file, f"contexts{length}"),
                TrieLevel(file, f"successors{length}"),
            )
            for length in range(1, order if file else 0)
        ]

    def descend(self, contexts: Columns) -> list[BackoffStep]:
        """Traverse to each sorted context's longest match. Adjacent duplicates share one lookup."""
        steps = []
        nodes = np.zeros(len(contexts[0]), np.int64)
        for word_ids, (level, _) in zip(contexts, self._levels):
            starts = run_starts([nodes, word_ids])
            active_runs = np.flatnonzero(nodes[starts] >= 0)
            matched, children = level.find(
                nodes[starts[active_runs]], word_ids[starts[active_runs]]
            )
            run_results = np.repeat([[-1], [0]], len(starts), axis=1)
            run_results[:, active_runs[matched]] = children, level.codes(children)
            steps.append(
                BackoffStep(
                    *np.repeat(run_results, np.diff(starts, append=len(nodes)), axis=1)
                )
            )
            nodes = steps[-1].nodes
        return steps

    def costs(
        self, steps: list[BackoffStep], words: np.ndarray, unigram: Unigram
    ) -> np.ndarray:
        """Return each word's quantised -log10 probability, backing off from its longest context."""
        costs = np.zeros(len(words), np.int64)
        unresolved = np.arange(len(words))
        for step, (_, level) in zip(steps[::-1], self._levels[::-1], strict=True):
            eligible = np.flatnonzero(
                (step.nodes[unresolved] >= 0) & (words[unresolved] != UNKNOWN_ID)
            )
            rows = unresolved[eligible]
            matched, entries = level.find(step.nodes[rows], words[rows])
            costs[rows[matched]] += level.codes(entries)
            unresolved = np.delete(unresolved, eligible[matched])
            costs[unresolved] += step.backoffs[unresolved]
        costs[unresolved] += quantise(unigram(words[unresolved]))
        return costs
