"""Compute a ledger slice's closing balance as a piecewise linear function of its opening balance.

Adjacent opening balances that produce the same receipts and issues are tracked as one span. There
are usually few spans at any stock level, because a stockout removes the dependence on the opening
balance.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

# Larger groups are split into batches of adjacent spans, most of which can then skip ahead.
_SPAN_BATCH_SIZE = 16


class Span(NamedTuple):
    """A range of opening balances, ``low`` to ``high``, mapped to ``slope * opening + shift``.

    The slope is 1 until an order depletes the stock; after that the opening balance has no effect.
    """

    low: int
    high: int
    slope: int
    shift: int

    def balance(self, opening: int) -> int:
        return self.slope * opening + self.shift

    def plus(self, units: int) -> "Span":
        return Span(self.low, self.high, self.slope, self.shift + units)


def _split_spans(spans: Iterable[Span], level: int) -> Iterator[Span]:
    """Split spans so that each one's balances are all below ``level`` or all at or above it."""
    for span in spans:
        boundary = level - span.shift
        if span.slope and span.low < boundary <= span.high:
            yield span._replace(high=boundary - 1)
            yield span._replace(low=boundary)
        else:
            yield span


def _merge_adjacent_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge adjacent spans that have the same slope and shift."""
    merged: list[Span] = []
    for span in spans:
        if merged and merged[-1].slope == span.slope and merged[-1].shift == span.shift:
            span = span._replace(low=merged.pop().low)
        merged.append(span)
    return merged


def _apply_restock(
    spans: Iterable[Span], usage: int, point: int, lot_size: int
) -> list[Span]:
    return [
        span.plus(
            lot_size - usage if span.balance(span.low) - usage < point else -usage
        )
        for span in _split_spans(spans, point + usage)
    ]


def _apply_stock_issue(spans: Iterable[Span], quantity: int) -> Iterator[Span]:
    for span in _split_spans(_split_spans(spans, 0), quantity):
        balance = span.balance(span.low)
        if balance >= quantity:
            yield span.plus(-quantity)
        else:
            yield span if balance < 0 else Span(span.low, span.high, 0, 0)


def advance(
    spans: list[Span],
    usages: np.ndarray,
    quantities: np.ndarray,
    point: int,
    lot_size: int,
) -> list[Span]:
    """Apply a sequence of orders to all opening balances in ``spans``.

    Two fast paths process a run of orders in one step. Balances well above the reorder point
    simply decrease. Balances within one lot above it stay in that range while orders are small,
    so only consumption modulo the lot size matters.
    """
    cum_demand = [0, *np.cumsum(usages + quantities).tolist()]
    is_large = (quantities[:-1] > point) | (quantities[:-1] + usages[1:] > lot_size)
    large_order_indices = [*np.flatnonzero(is_large).tolist(), len(usages) - 1]
    usage = usages.tolist()
    quantity = quantities.tolist()

    def is_steady_state(span: Span) -> bool:
        return (
            point <= span.balance(span.low)
            and span.balance(span.high) < point + lot_size
        )

    completed = []
    pending = [(spans, 0)]
    while pending:
        group, step = pending.pop()
        headroom = min(span.balance(span.low) for span in group) - max(point, 0)
        if step == len(usage):
            completed += group
        elif headroom >= usage[step] + quantity[step]:
            stop = bisect_right(cum_demand, cum_demand[step] + headroom) - 1
            pending.append(
                (
                    [span.plus(cum_demand[step] - cum_demand[stop]) for span in group],
                    stop,
                )
            )
        elif len(group) > _SPAN_BATCH_SIZE:
            pending += [
                (list(batch), step) for batch in batched(group, _SPAN_BATCH_SIZE // 2)
            ]
        else:
            group = _apply_restock(group, usage[step], point, lot_size)
            stop = large_order_indices[bisect_left(large_order_indices, step)]
            if stop > step and all(map(is_steady_state, group)):
                consumed = (
                    cum_demand[stop] + usage[stop] - cum_demand[step] - usage[step]
                )
                group = _apply_restock(group, consumed % lot_size, point, lot_size)
                step = stop
            pending.append(
                (
                    _merge_adjacent_spans(_apply_stock_issue(group, quantity[step])),
                    step + 1,
                )
            )
    return _merge_adjacent_spans(sorted(completed))
