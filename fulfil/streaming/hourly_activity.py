"""Order changes per warehouse and hour of event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    hour_start_utc,
    micros_between,
)
from fulfil.functions.orders import has_status
from fulfil.sources.files import materialize
from fulfil.streaming.feed import FeedJob, deduplicate_stream
from fulfil.streaming.layers import AppendTable, AdditiveTable

OVERDUE_AFTER_HOURS = 48

_WAREHOUSE_HOUR_KEY = ("warehouse_id", "hour_start")


class HourlyActivity(FeedJob):
    """Counts on-time updates and their orders; overdue updates are counted and stored separately.

    Lateness compares ``updated_at`` with ``received_at`` rather than a watermark, so it does not
    depend on when the job runs. Each update emits an update event and, if on time, an order event
    for that hour. Deduplicating both makes every count additive, including distinct orders.
    """

    name = "hourly_activity"
    layout = {
        name: AdditiveTable(_WAREHOUSE_HOUR_KEY),
        "overdue_updates": AppendTable(("update_id",)),
    }

    def changes(self, feed: DataFrame) -> DataFrame:
        max_delay_micros = OVERDUE_AFTER_HOURS * SECONDS_PER_HOUR * MICROS_PER_SECOND
        is_overdue = micros_between("updated_at", "received_at") > max_delay_micros
        is_update_event = F.col("of_update")
        events = (
            feed.withColumn("of_update", F.explode(F.lit([True, False])))
            .filter(is_update_event | ~is_overdue)
            .select(
                "warehouse_id",
                hour_start_utc("updated_at").alias("hour_start"),
                F.when(is_update_event, F.col("update_id")).alias("update_id"),
                F.when(~is_update_event, F.col("order_id")).alias("order_id"),
                F.when(is_update_event & ~is_overdue, F.col("order_status")).alias(
                    "order_status"
                ),
                F.when(is_overdue, F.struct(*feed.columns)).alias("overdue"),
            )
        )
        return deduplicate_stream(events, *_WAREHOUSE_HOUR_KEY, "update_id", "order_id")

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "announcements")
        counts = batch_df.groupBy(*_WAREHOUSE_HOUR_KEY).agg(
            (F.count("update_id") - F.count("overdue")).alias("updates"),
            F.count("order_id").alias("orders"),
            F.count_if(has_status("Delivered")).alias("deliveries"),
            F.count_if(has_status("Cancelled")).alias("cancellations"),
            F.count("overdue").alias("overdue_updates"),
        )
        overdue_df = batch_df.filter(F.col("overdue").isNotNull()).select("overdue.*")
        self.tables.add(
            {self.name: counts, "overdue_updates": overdue_df}, batch=batch_id
        )

    def overdue_updates(self) -> DataFrame:
        """Read the side output of overdue updates, deduplicated and with all feed columns."""
        return self.tables.read("overdue_updates")
