"""Stock transfers that balance capacity utilization across warehouses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions.aggregates import global_window
from fulfil.functions.numeric import clip_lower, floor_divide, coalesce_zero
from fulfil.operators.stock import last_known_levels
from fulfil.primitives.sequences import add_running_totals
from fulfil.sources.files import materialize


def rebalancing_plan(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Plan transfers that distribute stock in proportion to warehouse capacity.

    The plan moves the minimum number of units. Each source warehouse ships its highest-stock
    products first, which keeps the number of transfers small.
    """
    stock_levels = materialize(
        last_known_levels(orders)
        .join(warehouses, "warehouse_id", "left_semi")
        .withColumn("units", F.floor("inventory_level").cast("bigint"))
        .filter(F.col("units") > 0)
        .drop("inventory_level"),
        "stock-levels",
    )
    lanes = materialize(
        _match_transfer_lanes(_compute_surpluses(stock_levels, warehouses)),
        "transfer-lanes",
    )
    cumulative_stock = add_running_totals(
        stock_levels.withColumnRenamed("warehouse_id", "from_warehouse")
        .join(lanes, "from_warehouse", "left_semi")
        .withColumn("descending", -F.col("units")),
        ["from_warehouse"],
        ["descending", "product_id"],
        units=F.col("units"),
    )
    stock_end = F.col("running_units")
    overlap = F.least(stock_end, "lane_end") - F.greatest(
        stock_end - F.col("units"), "lane_start"
    )
    return (
        cumulative_stock.join(lanes, "from_warehouse")
        .select("product_id", "from_warehouse", "to_warehouse", overlap.alias("units"))
        .filter(F.col("units") > 0)
    )


def _compute_surpluses(stock_levels: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute each warehouse's surplus over its target share in whole units; surpluses sum to 0.

    Shares are rounded down. Leftover units stay in their current warehouse where possible and
    are otherwise allocated by largest remainder.
    """
    network_window = global_window()
    capacity = clip_lower("capacity_units", 0)
    total_capacity = F.sum(capacity).over(network_window)
    share_numerator = (
        F.sum("held").over(network_window).cast("decimal(20,0)") * capacity
    )
    excess = F.col("held") - F.col("share")
    priority_window = network_window.orderBy(
        F.desc(F.col("remainder") > 0),
        F.desc(excess > 0),
        F.desc("remainder"),
        "warehouse_id",
    )
    should_round_up = F.row_number().over(priority_window) <= F.sum(excess).over(
        network_window
    )
    warehouse_stock = stock_levels.groupBy("warehouse_id").agg(
        F.sum("units").alias("held")
    )
    return (
        warehouses.join(warehouse_stock, "warehouse_id", "left")
        .withColumn("held", coalesce_zero("held"))
        .withColumn("share", floor_divide(share_numerator, total_capacity))
        .withColumn("remainder", F.try_mod(share_numerator, total_capacity))
        .select("warehouse_id", (excess - should_round_up.cast("int")).alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def _match_transfer_lanes(surpluses: DataFrame) -> DataFrame:
    """Assign ranges of each source warehouse's surplus units to destination warehouses.

    Cumulative surpluses and deficits define interval boundaries on a shared axis. Each interval
    has one source and one destination, so there are fewer lanes than warehouses.
    """
    is_source = F.col("surplus") > 0
    role_window = Window.partitionBy(is_source).orderBy("warehouse_id")
    boundary_window = global_window().orderBy("end")

    def backward_fill(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(
            global_window().orderBy(F.desc("end"))
        )

    source_start = F.min("start").over(Window.partitionBy("from_warehouse"))
    return (
        surpluses.withColumn("end", F.sum(F.abs("surplus")).over(role_window))
        .groupBy("end")
        .agg(
            F.max(F.when(is_source, F.col("warehouse_id"))).alias("giver"),
            F.max(F.when(~is_source, F.col("warehouse_id"))).alias("receiver"),
        )
        .withColumn("from_warehouse", backward_fill("giver"))
        .withColumn("to_warehouse", backward_fill("receiver"))
        .withColumn("start", F.lag("end", default=0).over(boundary_window))
        .select(
            "from_warehouse",
            "to_warehouse",
            (F.col("start") - source_start).alias("lane_start"),
            (F.col("end") - source_start).alias("lane_end"),
        )
    )
