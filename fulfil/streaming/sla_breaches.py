"""Orders that pass their SLA deadline with no delivery or cancellation reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.dates import midnight_utc
from fulfil.operators.history import UPDATE_SORT_COLUMNS
from fulfil.sources.files import materialize
from fulfil.streaming.feed import FeedJob
from fulfil.streaming.layers import TOMBSTONE, UpsertTable


class SlaBreaches(FeedJob):
    """Detects SLA breaches for orders whose earliest update has an open status.

    The table stores orders that were not closed before their deadline, plus an event-time clock
    (the maximum ``updated_at`` seen) that makes replays deterministic. An order is in breach once
    the clock reaches its deadline; this is evaluated on read, so its row needs no update or
    rewrite. A late-arriving update showing that the order closed on time retracts the breach.
    """

    name = "sla_breaches"
    layout = {name: UpsertTable(("order_id",))}

    def changes(self, feed: DataFrame) -> DataFrame:
        is_closed = order.is_delivered() | order.is_cancelled()
        deadline = F.when(
            ~is_closed, midnight_utc(F.date_add("order_date", order.sla_days() + 1))
        )
        update_struct = F.struct(
            *UPDATE_SORT_COLUMNS, "warehouse_id", deadline.alias("deadline")
        )
        return feed.groupBy("order_id").agg(
            F.min(update_struct).alias("first"),
            F.min(F.when(is_closed, F.col("updated_at"))).alias("closed_at"),
            F.max("updated_at").alias("now"),
        )

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "watched-orders")
        (clock,) = batch_df.agg(
            F.unix_micros(F.greatest(F.max("now"), self._clock()))
        ).first()
        orders = batch_df.select(
            "order_id", "first.warehouse_id", "first.deadline", "closed_at"
        )
        meets_sla = F.isnull("deadline") | order.coalesce_false(
            F.col("closed_at") < F.col("deadline")
        )
        self.tables.add(
            {self.name: orders.withColumn(TOMBSTONE, meets_sla)},
            batch=batch_id,
            clock=clock,
        )

    def result(self) -> DataFrame:
        return super().result().filter(F.col("deadline") <= self._clock())

    def _clock(self) -> Column:
        return F.timestamp_micros(F.lit(self.tables.fact("clock")).cast("bigint"))
