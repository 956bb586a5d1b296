"""Incremental jobs that apply a change feed batch to previously stored tables and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.functions.aggregates import total
from fulfil.functions.dates import month_start
from fulfil.functions.numeric import rounded
from fulfil.jobs.order_store import OrderStore
from fulfil.primitives.periods import MONTH, fill_gaps, report_span
from fulfil.sources.files import write_table
from fulfil.sources.storage import Location


def upsert_orders(orders: DataFrame, updates: DataFrame, out: Location) -> DataFrame:
    """Upsert ``updates`` into the order store, initializing it from ``orders`` on the first run."""
    store = OrderStore(out / "current_orders")
    if not store.exists():
        store.create(orders)
    store.merge(updates)
    last_update_id = F.col("update_id").alias("last_update_id")
    return store.read().select(*orders.columns, last_update_id, "change_type")


def refresh_monthly_trends(
    orders: DataFrame, updates: DataFrame, out: Location
) -> DataFrame:
    """Incrementally update the stored monthly report with deltas from the changed orders.

    The first run builds the report from ``orders``. ``orders_change`` and ``revenue_change`` are
    cumulative from that baseline.
    """
    tracked_cols = ["order_date", "selling_price", "demand"]
    store = OrderStore(out / "live_monthly_trends")
    if not store.exists():
        baseline = _monthly_deltas(orders.withColumn("sign", F.lit(1)), is_change=False)
        store.create(
            orders.select("order_id", *tracked_cols), report=_monthly_report(baseline)
        )
    with store.merging(updates, tracked_cols) as merge:
        deltas = _monthly_deltas(merge.movements, is_change=True)
        refreshed = _monthly_report(store.report("report").unionByName(deltas))
        write_table(refreshed, merge.draft / "report")
    return store.report("report")


def _monthly_deltas(signed_rows: DataFrame, is_change: bool) -> DataFrame:
    sign = F.col("sign")
    revenue = sign * F.col("selling_price")
    return signed_rows.select(
        month_start("order_date").alias("month_start"),
        sign.alias("total_orders"),
        revenue.alias("total_revenue"),
        (sign * F.col("demand").cast("bigint")).alias("total_demand"),
        (sign * int(is_change)).alias("orders_change"),
        (revenue * int(is_change)).alias("revenue_change"),
    )


def _monthly_report(deltas: DataFrame) -> DataFrame:
    """Sum by month, filling gaps between the first and last with current or baseline orders."""
    metrics = deltas.drop("month_start").columns
    monthly_totals = (
        deltas.groupBy(F.col("month_start").alias("period"))
        .agg(*[total(metric).alias(metric) for metric in metrics])
        .filter((F.col("total_orders") > 0) | (F.col("orders_change") < 0))
        .withColumns(
            {
                column: rounded(column, 2)
                for column in ("total_revenue", "revenue_change")
            }
        )
    )
    gap_filled = fill_gaps(monthly_totals, (), MONTH, report_span())
    return gap_filled.select(F.col("period").alias("month_start"), *metrics)
