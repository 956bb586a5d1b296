"""Merge-on-read tables that streaming jobs update incrementally.

A table is a short list of Parquet layers, merged at read time. Each micro-batch writes a new layer,
which is compacted with earlier layers of similar size. A row is thus rewritten O(log n) times, and
a table of a billion rows has at most thirty layers, regardless of the number of batches.
"""

import json
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.jobs.outputs import run_concurrently
from fulfil.primitives.versions import get_latest_records
from fulfil.sources.files import write_table
from fulfil.sources.snapshots import Snapshots
from fulfil.sources.storage import ManagedFolder, Location

# In an ``UpsertTable``, a row with this flag set deletes its key.
TOMBSTONE = "_removed"
_VERSION = "_version"

# Superseded versions are retained for this many batches so that in-flight reads can finish.
_VERSIONS_FOR_READERS = 20
_MAX_FILTER_KEYS = 1_000


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose files are sorted by ``key``."""

    key: tuple[str, ...]

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows


class UpsertTable(AppendTable):
    """A table that keeps the latest row for each key."""

    def combine(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.key, [_VERSION])


class AdditiveTable(AppendTable):
    """A table that sums the metric columns for each key."""

    def combine(self, rows: DataFrame) -> DataFrame:
        metrics = rows.drop(*self.key, _VERSION).schema
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in metrics
        ]
        return rows.groupBy(*self.key).agg(*sums, F.max(_VERSION).alias(_VERSION))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(TOMBSTONE)) if TOMBSTONE in rows.columns else rows


class LayeredTables:
    """Tables committed together. Each version records their layers and metadata (``facts``)."""

    def __init__(self, root: Location, layout: Mapping[str, AppendTable]):
        self._kinds = layout
        self._folder = root / "layers"
        self._versions = Snapshots(root / "versions", keep=_VERSIONS_FOR_READERS)
        self._written: dict[str, ManagedFolder] = {}
        self._in_use: deque[set[str]] = deque(maxlen=_VERSIONS_FOR_READERS)

    def _state(self) -> dict:
        latest = self._versions.latest()
        return json.loads((latest / "state.json").read_text()) if latest else {}

    def fact(self, name: str, default: object = None) -> object:
        return self._state().get(name, default)

    def read(self, table: str, among: DataFrame | None = None) -> DataFrame:
        """Read the latest version of the table, optionally filtered to the keys in ``among``."""
        if not (layers := self.fact("layers")):
            raise FileNotFoundError(
                f"nothing has been published under {self._folder.parent.path}"
            )
        spec = self._kinds[table]
        rows = self._open(layers[table])
        if among is not None:
            keys_df = among.select(*spec.key)
            filter_keys = keys_df.limit(_MAX_FILTER_KEYS + 1).collect()
            if len(filter_keys) <= _MAX_FILTER_KEYS:
                # Predicate pushdown lets the scan skip non-matching pages of the sorted files.
                rows = rows.filter(
                    F.col(spec.key[0]).isin([key[0] for key in filter_keys])
                )
            rows = rows.join(keys_df, list(spec.key), "left_semi")
        rows = spec.combine(rows) if len(layers[table]) > 1 else rows
        return _drop_tombstones(rows).drop(TOMBSTONE, _VERSION)

    def add(self, updates: Mapping[str, DataFrame], **facts: object) -> None:
        """Commit a version with the given rows (at most one per key) and metadata updates."""
        state = self._state()
        version = F.lit(self._versions.next_version())
        layers = state.get("layers", {})
        versioned = {
            table: rows.withColumn(_VERSION, version) for table, rows in updates.items()
        }
        writes = {
            t: partial(self._grow, t, layers.get(t, []), rows)
            for t, rows in versioned.items()
        }
        with self._versions.publish() as staging_dir:
            layers |= run_concurrently(staging_dir.spark, writes)
            (staging_dir / "state.json").write_text(
                json.dumps(state | facts | {"layers": layers})
            )
        self._in_use.append(
            {name for table_layers in layers.values() for name, _ in table_layers}
        )
        for name in self._written.keys() - set().union(*self._in_use):
            self._written.pop(name).remove()

    def _open(self, layers: list) -> DataFrame:
        return self._folder.spark.read.parquet(
            *[(self._folder / name).path for name, _ in layers]
        )

    def _write(self, table: str, rows: DataFrame) -> tuple[str, int]:
        folder = self._folder.fresh(table)
        self._written[folder.name] = folder
        sorted_df = rows.sortWithinPartitions(*self._kinds[table].key)
        return folder.name, write_table(sorted_df, folder).count()

    def _grow(self, table: str, layers: list, rows: DataFrame) -> list:
        """Add a layer, compact if needed, and return each layer's name and row count, oldest first."""
        older, pending = list(layers), [self._write(table, rows)]
        if older and not pending[0][1]:
            return older
        while older and older[-1][1] <= 2 * sum(row_count for _, row_count in pending):
            pending.append(older.pop())
        if len(pending) > 1:
            compacted_df = (
                self._kinds[table].combine(self._open(pending)).hint("rebalance")
            )
            pending = [
                self._write(
                    table, compacted_df if older else _drop_tombstones(compacted_df)
                )
            ]
        return older + pending
