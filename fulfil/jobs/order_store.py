"""A merge-on-read order table maintained from the change feed.

Rewriting all orders for every batch would be too expensive. Each batch instead writes a delta
layer of its effective changes, which readers merge with the base table. The layers are
periodically compacted into a new base table. The base table is bucketed by order id, so merges
and reads shuffle only the changes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.operators.history import UPDATE_SORT_COLUMNS
from fulfil.primitives.versions import get_latest_records
from fulfil.sources.bucketed import read_bucketed, write_bucketed
from fulfil.sources.files import read_table, write_table
from fulfil.sources.snapshots import Snapshots
from fulfil.sources.storage import Location, scratch_folder

_KEY = "order_id"


class PendingMerge(NamedTuple):
    """An uncommitted merge. Reports written to ``draft`` are published in the same snapshot.

    ``movements`` holds each changed order's post-image with ``sign`` 1 and pre-image with -1,
    which is enough to update an additive report incrementally.
    """

    draft: Location
    movements: DataFrame


class OrderStore:
    """Stores each order with its latest ``updated_at``, ``update_id`` and ``change_type``."""

    def __init__(self, root: Location, most_layers: int = 16):
        self.most_layers = most_layers
        # Retain two base tables with their layers, since readers may still use the previous one.
        self.snapshots = Snapshots(root, keep=2 * (most_layers + 1))

    def exists(self) -> bool:
        return self.snapshots.latest() is not None

    def create(self, orders: DataFrame, **reports: DataFrame) -> None:
        """Publish the initial snapshot of the orders and any associated reports."""
        initial_metadata = {
            "updated_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
            "change_type": F.lit("untouched"),
        }
        with self.snapshots.publish() as staging_dir:
            write_bucketed(
                orders.withColumns(initial_metadata), staging_dir / "orders", _KEY
            )
            for name, report in reports.items():
                write_table(report, staging_dir / name)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, ignoring any that are not newer than the stored version."""
        with self.merging(updates):
            pass

    @contextmanager
    def merging(
        self, updates: DataFrame, columns: Sequence[str] = ()
    ) -> Iterator[PendingMerge]:
        """Yield a pending merge with pre- and post-images of ``columns``; commit it on success."""
        base, layers = self._layers()
        stored = base.unionByName(_read_changes(base, layers)).select(
            _KEY, *UPDATE_SORT_COLUMNS, "change_type", *columns
        )
        latest_updates = _latest_versions(
            updates.select(*base.drop("change_type").columns)
        )
        with self.snapshots.publish() as staging_dir:
            with scratch_folder(staging_dir.spark, "winning-updates") as temp_dir:
                newer_updates = _filter_newer_updates(
                    write_table(latest_updates, temp_dir), stored
                )
                changes = write_table(newer_updates, staging_dir / "changes")
            if len(layers) >= self.most_layers:
                write_bucketed(
                    _apply_changes(base, [*layers, staging_dir]),
                    staging_dir / "orders",
                    _KEY,
                )
            new_rows = changes.select(*columns, F.lit(1).alias("sign"))
            old_rows = changes.filter(F.col("old").isNotNull()).select("old.*")
            yield PendingMerge(
                staging_dir, new_rows.union(old_rows.select(*columns, F.lit(-1)))
            )

    def read(self) -> DataFrame:
        """Return the latest version of each order."""
        return _apply_changes(*self._layers())

    def report(self, name: str) -> DataFrame:
        """Read a report from the latest snapshot."""
        return read_table(self.snapshots.current() / name)

    def _layers(self) -> tuple[DataFrame, list[Location]]:
        """Return the latest base table and the delta layers published after it."""
        layers = []
        for snapshot in self.snapshots.history():
            if (snapshot / "orders").exists():
                return read_bucketed(snapshot / "orders", _KEY), layers
            layers.append(snapshot)
        raise FileNotFoundError(
            f"no order table has been created at {self.snapshots.root.path}"
        )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, [_KEY], UPDATE_SORT_COLUMNS)


def _filter_newer_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updates newer than the stored version, with ``change_type`` and the ``old`` row."""
    current = _latest_versions(stored.join(updates.select(_KEY), _KEY, "left_semi"))
    old_rows = current.select(_KEY, F.struct(*current.drop(_KEY).columns).alias("old"))
    # New and never-updated orders have null version fields, which sort first.
    old_version = F.struct(*[F.col(f"old.{column}") for column in UPDATE_SORT_COLUMNS])
    in_initial_load = F.col("old.change_type") != "inserted"
    return (
        updates.join(old_rows, _KEY, "left")
        .filter(F.struct(*UPDATE_SORT_COLUMNS) > old_version)
        .withColumn(
            "change_type", F.when(in_initial_load, "updated").otherwise("inserted")
        )
    )


def _read_changes(base: DataFrame, layers: Sequence[Location]) -> DataFrame:
    if not layers:
        return base.filter(F.lit(False))
    paths = [(layer / "changes").path for layer in layers]
    return base.sparkSession.read.schema(base.schema).parquet(*paths)


def _apply_changes(base: DataFrame, layers: Sequence[Location]) -> DataFrame:
    changes = _read_changes(base, layers)
    unchanged = base.join(changes.select(_KEY), _KEY, "left_anti")
    return unchanged.unionByName(
        _latest_versions(changes) if len(layers) > 1 else changes
    )
