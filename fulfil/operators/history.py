"""Order status history derived from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.functions.dates import MICROS_PER_SECOND, micros_between
from fulfil.functions.numeric import floor_divide
from fulfil.functions.orders import label
from fulfil.primitives.sequences import find_consecutive_runs

# Updates are sorted by event time, regardless of arrival time.
UPDATE_SORT_COLUMNS = ("updated_at", "update_id")


def status_history(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive same-status updates into one interval with its duration."""
    statuses = updates.select("order_id", *UPDATE_SORT_COLUMNS, label("order_status"))
    valid_from = F.col("start.updated_at")
    valid_to = F.col("next_start.updated_at")
    status_runs = find_consecutive_runs(
        statuses, ["order_id"], UPDATE_SORT_COLUMNS, state="order_status", distinct=True
    )
    return status_runs.select(
        "order_id",
        F.col("run_no").cast("int").alias("spell_no"),
        "order_status",
        F.col("rows").alias("updates"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        floor_divide(micros_between(valid_from, valid_to), MICROS_PER_SECOND).alias(
            "seconds_in_status"
        ),
    )
