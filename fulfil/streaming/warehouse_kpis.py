"""Streaming warehouse KPIs that count each order once, in its latest state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.aggregates import total
from fulfil.functions.numeric import rounded
from fulfil.operators.history import UPDATE_SORT_COLUMNS
from fulfil.primitives.versions import get_latest_records
from fulfil.sources.files import materialize
from fulfil.streaming.feed import FeedJob
from fulfil.streaming.layers import UpsertTable, AdditiveTable

_KPI_COLUMNS = (
    "orders",
    "delivered_orders",
    "cancelled_orders",
    "open_orders",
    "late_deliveries",
    "revenue",
)


class WarehouseKpis(FeedJob):
    """Adds each changed order's new contribution to the KPIs and retracts its previous one.

    Streaming aggregations do not expose the value a row replaced, so contributions are stored in
    a table that each micro-batch looks up by order ID.
    """

    name = "warehouse_kpis"
    layout = {
        name: AdditiveTable(("warehouse_id",)),
        "contributions": UpsertTable(("order_id",)),
    }

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "order_id",
            *UPDATE_SORT_COLUMNS,
            "warehouse_id",
            F.lit(1).alias("orders"),
            order.is_delivered().cast("int").alias("delivered_orders"),
            order.is_cancelled().cast("int").alias("cancelled_orders"),
            (order.is_valid() & ~order.is_delivered()).cast("int").alias("open_orders"),
            order.is_late().cast("int").alias("late_deliveries"),
            F.when(order.is_valid(), F.col("selling_price")).alias("revenue"),
        )

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        new = materialize(_get_latest_contributions(batch_df), "new-contributions")
        deltas = new.withColumn("sign", F.lit(1))
        if batch_id:
            old = materialize(
                self.tables.read("contributions", among=new), "old-contributions"
            )
            new = _get_latest_contributions(new.unionByName(old))
            deltas = new.withColumn("sign", F.lit(1)).unionByName(
                old.withColumn("sign", F.lit(-1))
            )
        signed_sums = [
            total(F.col(kpi) * F.col("sign")).alias(kpi) for kpi in _KPI_COLUMNS
        ]
        kpi_deltas = deltas.groupBy("warehouse_id").agg(*signed_sums)
        kpi_deltas = kpi_deltas.withColumn("revenue", rounded("revenue", 2))
        self.tables.add({"contributions": new, self.name: kpi_deltas}, batch=batch_id)

    def result(self) -> DataFrame:
        return super().result().filter(F.col("orders") > 0)


def _get_latest_contributions(contributions: DataFrame) -> DataFrame:
    return get_latest_records(contributions, ["order_id"], UPDATE_SORT_COLUMNS)
