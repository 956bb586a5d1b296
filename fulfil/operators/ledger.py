"""Replay historical orders under the flat reorder policy.

Each receipt depends on the running balance, so the replay cannot be a window sum. Spark partitions
and sorts the orders by stock key, and tasks stream through them in constant memory.

To handle skew, hot keys are split into slices that are replayed in parallel, which requires each
slice's opening balance. Each slice first computes its closing balance for every possible opening
balance; chaining these compact summaries yields the actual opening balances. The result is
identical to a sequential replay.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fulfil import policy
from fulfil.functions.numeric import coalesce_zero
from fulfil.operators import ledger_spans, ledger_steps
from fulfil.operators.flat_policy import lot_size, planning_inputs, reorder_point_units
from fulfil.operators.stock import ORDER_SORT_COLUMNS, STOCK_KEY
from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.slices import SLICE, Slicing
from fulfil.session import register_pickle_by_value
from fulfil.sources.files import materialize, write_table
from fulfil.sources.storage import scratch_folder

# Search grid for the safety factor: 0 to 10 in steps of 0.25.
CANDIDATE_FACTORS = tuple(Decimal("0.25") * step for step in range(41))

_SEGMENT_KEY = (*STOCK_KEY, SLICE)
_TASK_INPUT_COLUMNS = (*STOCK_KEY, "lot", "other_use", "quantity", "points", "openings")
_STOCK_KEY_SCHEMA = "product_id string, warehouse_id string"

register_pickle_by_value(ledger_spans, ledger_steps)


def replay_ledger(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    safety_factor: Decimal = policy.SAFETY_FACTOR,
) -> DataFrame:
    """Simulate stock movements for every order whose product has planning inputs.

    Each row holds the units received before the order, the units issued and the remaining stock.
    """
    segments = _build_segments(orders, products, suppliers, [safety_factor])
    return segments.select("order_id", *_TASK_INPUT_COLUMNS).mapInArrow(
        ledger_steps.replay_orders,
        f"order_id string, {_STOCK_KEY_SCHEMA}, received bigint, issued bigint, stock_level bigint",
    )


def safety_factor_search(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    target_fill_rate: Decimal = policy.FILL_RATE_TARGET,
    factors: Sequence[Decimal] = CANDIDATE_FACTORS,
) -> DataFrame:
    """Find the first of ``factors`` that meets the target fill rate for each stock key.

    More safety stock shifts receipt timing and can lower the fill rate, so all factors are tried.
    If none meets the target, the safety factor is null and the metrics use the last factor.
    """
    partial_totals = (
        _build_segments(orders, products, suppliers, factors)
        .select("daily_demand_rate", "lead_days", *_TASK_INPUT_COLUMNS)
        .mapInArrow(
            partial(ledger_steps.total_issues, width=len(factors)),
            f"{_STOCK_KEY_SCHEMA}, daily_demand_rate decimal(8,2), lead_days int, "
            "units_ordered bigint, issued array<bigint>",
        )
    )
    issued = F.array(*[F.expr(f"sum(issued[{i}])") for i in range(len(factors))])
    required_units = F.ceil(F.col("units_ordered") * F.lit(target_fill_rate)).cast(
        "bigint"
    )
    meets_target = F.transform("issued", lambda units: units >= F.col("needed"))
    factor_position = F.coalesce(F.nullifzero("place"), F.lit(len(factors))).cast("int")
    factor = F.element_at(_factor_array(factors), factor_position)
    return (
        partial_totals.groupBy(*STOCK_KEY, "daily_demand_rate", "lead_days")
        .agg(F.sum("units_ordered").alias("units_ordered"), issued.alias("issued"))
        .withColumn("needed", required_units)
        .withColumn("place", F.array_position(meets_target, True))
        .select(
            *STOCK_KEY,
            F.when(F.col("place") > 0, factor).alias("safety_factor"),
            reorder_point_units(factor).alias("reorder_point"),
            "units_ordered",
            F.element_at("issued", factor_position).alias("units_issued"),
        )
    )


def _factor_array(factors: Sequence[Decimal]) -> Column:
    if not factors or any(round(factor, 2) != factor for factor in factors):
        raise ValueError("give one or more safety factors with at most two decimals")
    return F.lit(list(factors)).cast("array<decimal(4,2)>")


def _build_segments(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    factors: Sequence[Decimal],
) -> DataFrame:
    """Build the partitioned, sorted input that ``ledger_steps`` expects."""
    slicing = Slicing.of(orders, STOCK_KEY, ORDER_SORT_COLUMNS)
    lot = F.ceil(lot_size()).cast("bigint").alias("lot")
    planning_lookup = materialize(
        planning_inputs(products, suppliers).select("*", lot), "plannable"
    )
    quantity = F.greatest("order_quantity", F.lit(0)).cast("bigint")
    steps = slicing.numbered(
        join_lookup_tables(orders, {"product_id": planning_lookup}, "inner")
    ).select(
        *_SEGMENT_KEY,
        *ORDER_SORT_COLUMNS,
        "daily_demand_rate",
        "lead_days",
        "lot",
        F.greatest(F.col("demand") - quantity, F.lit(0))
        .cast("bigint")
        .alias("other_use"),
        quantity.alias("quantity"),
    )
    segments = _with_reorder_points(steps, factors)
    opening_balances = F.transform("points", lambda point: point + F.col("lot"))
    if slicing.cuts:
        with scratch_folder(orders.sparkSession, "hot-stocks") as scratch_dir:
            hot_key_steps = write_table(slicing.split_rows(steps), scratch_dir)
            segments = _with_slice_values(
                segments, _slice_opening_balances(hot_key_steps, factors)
            )
        opening_balances = F.transform(
            "points",
            lambda point: F.coalesce(F.col("carried")[point], point + F.col("lot")),
        )
    return _sort_in_ledger_order(segments.withColumn("openings", opening_balances))


def _with_reorder_points(steps: DataFrame, factors: Sequence[Decimal]) -> DataFrame:
    """Add an array of reorder points, one per safety factor, to the first row of each segment."""
    is_first_row = (
        F.row_number().over(
            Window.partitionBy(*_SEGMENT_KEY).orderBy(*ORDER_SORT_COLUMNS)
        )
        == 1
    )
    reorder_points = F.transform(
        _factor_array(factors), lambda factor: reorder_point_units(factor)
    )
    # Other rows get an empty list: Arrow takes quadratic time to write a run of null lists.
    return steps.withColumn(
        "points", F.when(is_first_row, reorder_points).otherwise(F.array())
    )


def _with_slice_values(segments: DataFrame, slice_values: DataFrame) -> DataFrame:
    """Broadcast join one row per hot-key slice. ``MAX_SLICES`` bounds the broadcast size."""
    return segments.join(
        F.broadcast(materialize(slice_values, "ledger-slices")),
        list(_SEGMENT_KEY),
        "left",
    )


def _sort_in_ledger_order(segments: DataFrame) -> DataFrame:
    """Enforce the sort order the tasks require. This is free, as the window has already sorted."""
    return segments.sortWithinPartitions(*_SEGMENT_KEY, *ORDER_SORT_COLUMNS)


def _backlogs(steps: DataFrame) -> DataFrame:
    """Compute each slice's opening backlog (<= 0) from ``other_use`` exceeding one lot per order.

    This needs only prefix sums. The actual balance exceeds the backlog by at most the full stock
    level (reorder point plus one lot).
    """
    net_inflow = F.col("lot") - F.col("other_use")
    slice_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(*ORDER_SORT_COLUMNS)
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy(SLICE)
    preceding_slices = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    running_max = F.greatest(
        F.max(F.col("start") + F.col("peak")).over(preceding_slices), F.lit(0)
    )
    return (
        steps.withColumn("gained", F.sum(net_inflow).over(slice_window))
        .groupBy(*_SEGMENT_KEY)
        .agg(F.sum(net_inflow).alias("gain"), F.max("gained").alias("peak"))
        .withColumn("start", coalesce_zero(F.sum("gain").over(preceding_slices)))
        .select(*_SEGMENT_KEY, (F.col("start") - running_max).alias("backlog"))
    )


def _slice_opening_balances(steps: DataFrame, factors: Sequence[Decimal]) -> DataFrame:
    """Return one row per slice, with ``carried`` mapping reorder points to opening balances."""
    span_schema = (
        f"{_STOCK_KEY_SCHEMA}, slice_no int, lot bigint, point bigint, "
        "low bigint, high bigint, slope bigint, shift bigint"
    )
    summarize_slices = partial(
        ledger_steps.closing_spans,
        schema=to_arrow_schema(StructType.fromDDL(span_schema)),
    )
    segments = _with_slice_values(
        _with_reorder_points(steps, factors), _backlogs(steps)
    )
    return (
        _sort_in_ledger_order(segments)
        .withColumnRenamed(SLICE, "slice_no")
        .drop(*ORDER_SORT_COLUMNS, "daily_demand_rate", "lead_days")
        .mapInArrow(summarize_slices, span_schema)
        .repartition(*STOCK_KEY, "point")
        .sortWithinPartitions(*STOCK_KEY, "point", "slice_no")
        .mapInArrow(ledger_steps.chain_slices, f"{span_schema}, opening bigint")
        .groupBy(*STOCK_KEY, F.col("slice_no").alias(SLICE))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("point", "opening"))).alias(
                "carried"
            )
        )
    )
