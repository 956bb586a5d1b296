"""The append-only log of order updates."""

from pyspark.sql import DataFrame

from fulfil.functions import orders as order
from fulfil.functions.numeric import rounded
from fulfil.streaming.feed import FeedJob, deduplicate_stream
from fulfil.streaming.layers import AppendTable


class OrderIngest(FeedJob):
    """Appends deduplicated updates, enriched with delivery and profit features."""

    name = "order_update_log"
    layout = {name: AppendTable(("update_id",))}

    def changes(self, feed: DataFrame) -> DataFrame:
        dates_out_of_order = (order.processing_days() < 0) | (order.transit_days() < 0)
        enriched_df = feed.select(
            "update_id",
            "order_id",
            "updated_at",
            order.label("order_status"),
            order.is_delivered().alias("is_delivered"),
            order.delay_days().alias("delivery_delay_days"),
            order.late_flag().alias("late_delivery_flag"),
            rounded(order.profit(), 2).alias("profit"),
            (~order.coalesce_false(dates_out_of_order)).alias("dates_valid"),
        )
        return deduplicate_stream(enriched_df, "update_id")

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.add({self.name: batch_df}, batch=batch_id)
