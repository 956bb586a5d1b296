"""The sequential part of the stock ledger, which runs inside tasks on Arrow batches.

For each order, other use leaves the balance; one lot arrives if the balance is below the reorder
point; and the order is served as far as the balance is positive.

Batches arrive in ledger order. The first row of a segment (a stock, or one slice of a hot stock)
carries the lists ``points`` and ``openings``: the reorder points to try and the opening balance
under each. A segment may continue in the next batch; only its balances are carried over.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fulfil.operators.ledger_spans import Span, advance

Batches = Iterator[pa.RecordBatch]

# With fewer segments left than this, a NumPy step for all costs more than a plain step for each.
_MIN_VECTORIZED_SIZE = 24


def _to_numpy_arrays(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    return [batch[column].to_numpy() for column in columns]


def _segment_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return batch["points"].value_lengths().to_numpy() > 0


def _extract_segments(
    batch: pa.RecordBatch, points: np.ndarray, balances: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First rows, points and balances of the batch's segments, given those of the batch before."""
    opens = _segment_start_mask(batch)
    continued = slice(0) if opens[0] else slice(-1, None)

    def stacked(before: np.ndarray, column: str) -> np.ndarray:
        new = batch[column].flatten().to_numpy().reshape(-1, before.shape[1])
        return np.vstack([before[continued], new])

    starts = np.union1d(0, np.flatnonzero(opens))
    return starts, stacked(points, "points"), stacked(balances, "openings")


def _apply_order(balance, point, lot, use, quantity):
    """Receipt, issue and new balance of one order; alike for numbers and for arrays of them."""
    received = lot * (balance - use < point)
    balance = balance - use + received
    served_in_part = (balance > 0) & (balance < quantity)
    issued = quantity * (balance >= quantity) + balance * served_in_part
    return received, issued, balance - issued


def replay_orders(batches: Batches) -> Batches:
    """Receipt, issue and stock level of every order under a single reorder point.

    A batch's segments advance together. Only the few longest finish on their own.
    """
    points = balances = np.empty((0, 1), np.int64)
    for batch in batches:
        rows, points, balances = _extract_segments(batch, points, balances)
        point, balance = points[:, 0], balances[:, 0]
        terms = np.stack(_to_numpy_arrays(batch, "lot", "other_use", "quantity"))
        entries = np.empty_like(terms)
        ends = np.append(rows[1:], len(batch))
        running = np.arange(len(rows))
        while len(running) >= _MIN_VECTORIZED_SIZE:
            entries[:, rows] = _apply_order(
                balance[running], point[running], *terms[:, rows]
            )
            balance[running] = entries[2, rows]
            unfinished = rows + 1 < ends[running]
            running = running[unfinished]
            rows = rows[unfinished] + 1
        for segment, row in zip(running, rows, strict=True):
            rest = slice(row, ends[segment])
            own_point = int(point[segment])
            steps = [(0, 0, int(balance[segment]))]
            for order in terms[:, rest].T.tolist():
                steps.append(_apply_order(steps[-1][2], own_point, *order))
            entries[:, rest], balance[segment] = np.transpose(steps[1:]), steps[-1][2]
        yield (
            batch.select(["order_id", "product_id", "warehouse_id"])
            .append_column("received", pa.array(entries[0]))
            .append_column("issued", pa.array(entries[1]))
            .append_column("stock_level", pa.array(np.maximum(entries[2], 0)))
        )


def total_issues(batches: Batches, width: int) -> Batches:
    """Units ordered, and units issued under each of ``width`` points, per segment and batch."""
    points = balances = np.empty((0, width), np.int64)
    for batch in batches:
        starts, points, balances = _extract_segments(batch, points, balances)
        ordered = np.add.reduceat(batch["quantity"].to_numpy(), starts)
        issued = ordered[:, None] - _compute_shortfalls(batch, starts, points, balances)
        per_point = pa.FixedSizeListArray.from_arrays(issued.ravel(), width)
        yield (
            batch.select(
                ["product_id", "warehouse_id", "daily_demand_rate", "lead_days"]
            )
            .take(starts)
            .append_column("units_ordered", pa.array(ordered))
            .append_column("issued", per_point.cast(pa.list_(pa.int64())))
        )


def _compute_shortfalls(
    batch: pa.RecordBatch, starts: np.ndarray, points: np.ndarray, balances: np.ndarray
) -> np.ndarray:
    """Unserved units per segment and reorder point; ``balances`` is moved on to the batch's end.

    All segments advance together. One whose balances all lie within a lot above their points
    serves small orders in full, and so skips to its next large order as ``advance`` does.
    """
    lots, uses, quantities = _to_numpy_arrays(batch, "lot", "other_use", "quantity")
    ends = np.append(starts[1:], len(batch))
    drawn = np.cumsum(uses + quantities) - quantities
    lowest_point = np.repeat(points.min(axis=1), ends - starts)
    is_large = (quantities > lowest_point) | (quantities + np.roll(uses, -1) > lots)
    large = np.union1d(np.flatnonzero(is_large), ends - 1)

    shortfalls = np.zeros_like(balances)
    running = np.arange(len(starts))
    rows = starts
    while len(running):
        point = points[running]
        lot = lots[rows, None]
        excess = balances[running] - uses[rows, None] - point
        excess += lot * (excess < 0)
        settled = ((excess >= 0) & (excess < lot)).all(axis=1)
        stops = np.where(settled, large[large.searchsorted(rows)], rows)
        skipped = (excess - (drawn[stops] - drawn[rows])[:, None]) % lot
        balance = point + np.where(settled[:, None], skipped, excess)

        wanted = quantities[stops, None]
        served = np.minimum(np.maximum(balance, 0), wanted)
        balances[running] = balance - served
        shortfalls[running] += wanted - served
        unfinished = stops + 1 < ends[running]
        running = running[unfinished]
        rows = stops[unfinished] + 1
    return shortfalls


def closing_spans(batches: Batches, schema: pa.Schema) -> Batches:
    """For every slice and reorder point, the closing balance as a function of the opening one.

    The opening lies between ``backlog`` and that plus a full stock.
    """
    head: dict = {}
    spans: dict[int, list[Span]] = {}

    def finished() -> pa.RecordBatch:
        rows = [
            {**head, "point": point, **s._asdict()}
            for point in spans
            for s in spans[point]
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        opens = _segment_start_mask(batch)
        uses, quantities = _to_numpy_arrays(batch, "other_use", "quantity")
        starts = np.union1d(0, np.flatnonzero(opens)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if opens[start]:
                yield finished()
                head = batch.slice(start, 1).to_pylist()[0]
                base = head["backlog"]
                top = head["backlog"] + head["lot"]
                spans = {
                    p: [Span(base + min(p, 0), top + p, 1, 0)] for p in head["points"]
                }
            orders = uses[start:end], quantities[start:end]
            spans = {p: advance(spans[p], *orders, p, head["lot"]) for p in spans}
    yield finished()


def chain_slices(batches: Batches) -> Batches:
    """Keep the span that each slice really opens in, with that ``opening``.

    Spans stream by in the order of stock, reorder point and slice; only one balance is held.
    """
    chain = passed = balance = None
    for batch in batches:
        kept, openings = [], []
        for row, span in enumerate(batch.to_pylist()):
            if chain != (
                key := (span["product_id"], span["warehouse_id"], span["point"])
            ):
                chain = key
                passed = None
                balance = span["point"] + span["lot"]
            if span["slice_no"] != passed and span["low"] <= balance <= span["high"]:
                kept.append(row)
                openings.append(balance)
                balance = span["slope"] * balance + span["shift"]
                passed = span["slice_no"]
        chosen = batch.take(pa.array(kept, pa.int64()))
        yield chosen.append_column("opening", pa.array(openings, pa.int64()))
