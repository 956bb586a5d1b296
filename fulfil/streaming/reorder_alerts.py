"""Streaming alerts for stock items below their reorder point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulfil.functions.orders import coalesce_false, is_stockout
from fulfil.operators.flat_policy import planning_inputs, reorder_point_units
from fulfil.operators.history import UPDATE_SORT_COLUMNS
from fulfil.operators.stock import ORDER_SORT_COLUMNS, STOCK_KEY
from fulfil.primitives.versions import get_latest_records
from fulfil.sources.files import materialize
from fulfil.sources.storage import Location
from fulfil.streaming.feed import FeedJob
from fulfil.streaming.layers import TOMBSTONE, UpsertTable

_READING_COLUMNS = (*STOCK_KEY, "update_id", "order_date", "inventory_level")


class ReorderAlerts(FeedJob):
    """Tracks the latest inventory reading per stock item and re-evaluates the items in each batch.

    If the reorder points have changed since the last run, all items are re-evaluated on start.
    """

    name = "reorder_alerts"
    layout = {name: UpsertTable(STOCK_KEY), "readings": UpsertTable(STOCK_KEY)}

    def __init__(self, out: Location, products: DataFrame, suppliers: DataFrame):
        super().__init__(out)
        self.reorder_points = planning_inputs(products, suppliers).select(
            "product_id", reorder_point_units().alias("reorder_point")
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        order_by = [*ORDER_SORT_COLUMNS, *UPDATE_SORT_COLUMNS]
        readings = feed.filter(F.col("inventory_level").isNotNull())
        return get_latest_records(
            readings.select(*STOCK_KEY, *order_by, "inventory_level"),
            STOCK_KEY,
            order_by,
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        row_hash = F.xxhash64(*self.reorder_points.columns).cast("decimal(20,0)")
        self._fingerprint = str(self.reorder_points.agg(F.sum(row_hash)).first()[0])
        if self.tables.fact("reorder_points", self._fingerprint) != self._fingerprint:
            alert_updates = self._verdicts(self.tables.read("readings"))
            self.tables.add(
                {self.name: alert_updates}, reorder_points=self._fingerprint
            )
        return super().start(feed, interval)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = materialize(batch_df.select(*_READING_COLUMNS), "readings")
        updates = {"readings": readings, self.name: self._verdicts(readings)}
        self.tables.add(updates, batch=batch_id, reorder_points=self._fingerprint)

    def _verdicts(self, readings: DataFrame) -> DataFrame:
        return readings.join(self.reorder_points, "product_id", "left").select(
            *_READING_COLUMNS,
            "reorder_point",
            is_stockout().alias("out_of_stock"),
            (~coalesce_false(F.col("inventory_level") < F.col("reorder_point"))).alias(
                TOMBSTONE
            ),
        )
