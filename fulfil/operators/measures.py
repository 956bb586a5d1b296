"""Named KPI measures that can be evaluated under any filter and grouping.

Every measure reduces to sums and counts. Any selection of them therefore takes one scan, and
subtotals are rolled up from the finest grain rather than recomputed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.numeric import map_lookup, ratio, ratio_or_zero
from fulfil.policy import UNKNOWN
from fulfil.primitives.grouping import (
    GroupingSets,
    build_rollup_aggregates,
    aggregate_grouping_sets,
)
from fulfil.sources.schemas import DIMENSION_KEYS

# Additive aggregates over orders.
ADDITIVE_MEASURES: dict[str, Callable[[], Column]] = {
    "total_orders": row_count,
    "valid_orders": lambda: F.count_if(order.is_valid()),
    "cancelled_orders": lambda: F.count_if(order.is_cancelled()),
    "delivered_orders": lambda: F.count_if(order.is_delivered()),
    "on_time_deliveries": lambda: F.count_if(order.is_on_time()),
    "late_deliveries": lambda: F.count_if(order.is_late()),
    "perfect_orders": lambda: F.count_if(order.is_perfect()),
    "backorders": lambda: F.count_if(order.has_status("Backordered")),
    "returns": lambda: F.count_if(order.is_returned()),
    "stockouts": lambda: F.count_if(order.is_stockout()),
    "total_revenue": lambda: total("selling_price"),
    "total_profit": lambda: total(order.profit()),
    "total_demand": lambda: total("demand"),
    "logistics_cost": lambda: total("shipping_cost"),
    "warehouse_cost": lambda: total("warehouse_cost"),
    "units_ordered": lambda: total("order_quantity"),
    "units_issued": lambda: total("stock_issued"),
}

# Means of a per-order value, ignoring nulls.
MEAN_MEASURES: dict[str, Callable[[], Column]] = {
    "avg_delivery_days": lambda: F.when(order.is_delivered(), order.delivery_days()),
    "avg_late_delay_days": lambda: F.when(order.is_late(), order.delay_days()),
    "avg_processing_days": order.processing_days,
    "avg_distance_km": lambda: F.col("distance_km"),
    "avg_demand": lambda: F.col("demand"),
    "avg_forecast_demand": lambda: F.col("forecast_demand"),
    "fill_rate": order.fill_rate,
    "mape": order.forecast_error_pct,
}

# Measures computed from other measures, as (formula, input measure names).
DERIVED_MEASURES: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "profit_margin": (ratio_or_zero, ("total_profit", "total_revenue")),
    "cancelled_rate": (ratio_or_zero, ("cancelled_orders", "total_orders")),
    "avg_order_value": (ratio_or_zero, ("total_revenue", "valid_orders")),
    "on_time_rate": (ratio_or_zero, ("on_time_deliveries", "delivered_orders")),
    "perfect_order_rate": (ratio_or_zero, ("perfect_orders", "valid_orders")),
    "stockout_rate": (ratio_or_zero, ("stockouts", "total_orders")),
    "return_rate": (ratio_or_zero, ("returns", "valid_orders")),
    "fulfillment_rate": (ratio_or_zero, ("units_issued", "units_ordered")),
    "logistics_cost_share": (ratio_or_zero, ("logistics_cost", "total_revenue")),
    "logistics_cost_per_order": (ratio_or_zero, ("logistics_cost", "valid_orders")),
    "forecast_accuracy_pct": (lambda mape: 100 - mape, ("mape",)),
    "forecast_bias": (sub, ("avg_forecast_demand", "avg_demand")),
}


def evaluate(
    orders: DataFrame,
    measures: Sequence[str],
    by: Sequence[Column | str] = (),
    where: Column | None = None,
    summed: bool = False,
) -> DataFrame:
    """Compute the measures for orders matching ``where``, grouped by the ``by`` columns.

    If ``summed`` is true, ``orders`` is pre-aggregated with the totals from ``expand_measures``.
    """
    aggregates, measure_cols = expand_measures(measures)
    if summed:
        aggregates = build_rollup_aggregates(orders, aggregates)
    filtered = orders if where is None else orders.filter(where)
    grouped = filtered.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*grouped.columns[: len(by)], *measure_cols)


def evaluate_subtotals(
    orders: DataFrame,
    measures: Sequence[str],
    grouping_sets: GroupingSets,
    always_total: bool = False,
) -> DataFrame:
    """Compute the measures per grouping set, in the layout of ``aggregate_grouping_sets``."""
    aggregates, measure_cols = expand_measures(measures)
    grouped = aggregate_grouping_sets(orders, grouping_sets, aggregates, always_total)
    return grouped.select(
        *[name for name in grouped.columns if name not in aggregates], *measure_cols
    )


def evaluate_by_attribute(
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    measures: Sequence[str],
    attributes: Mapping[str, tuple[str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Compute the measures by dimension column, keyed by ``attribute``, ``listed`` and ``value``.

    ``attributes`` maps each title to a dimension table and column. Orders are pre-aggregated by ID
    in one scan before joining to the dimensions. Unmatched IDs form one row per attribute.
    """
    aggregates, measure_cols = expand_measures(measures)
    tables = list(dict.fromkeys(table for table, _ in attributes.values()))
    keys = [DIMENSION_KEYS[table] for table in tables]

    def build_attribute_array(table: str, is_matched: bool) -> Column:
        entries = [
            F.struct(
                F.lit(title).alias("attribute"),
                F.lit(is_matched).alias("listed"),
                (F.col(column).cast("string") if is_matched else F.lit(UNKNOWN)).alias(
                    "value"
                ),
            )
            for title, (source, column) in attributes.items()
            if source == table
        ]
        return F.array(*entries)

    filtered = orders if where is None else orders.filter(where)
    table_labels = [
        F.when(F.grouping(key) == 0, table) for table, key in zip(tables, keys)
    ]
    totals_by_id = filtered.groupingSets([[key] for key in keys], *keys).agg(
        F.coalesce(*table_labels).alias("master"),
        F.coalesce(*keys).alias("id"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    attribute_lookup = [
        dimensions[table].select(F.lit(table), key, build_attribute_array(table, True))
        for table, key in zip(tables, keys)
    ]
    attribute_lookup = reduce(DataFrame.union, attribute_lookup).toDF(
        "master", "id", "values"
    )
    default_values = map_lookup(
        "master", {table: build_attribute_array(table, False) for table in tables}
    )
    return (
        totals_by_id.join(attribute_lookup, ["master", "id"], "left")
        .select(F.inline(F.coalesce("values", default_values)), *aggregates)
        .groupBy("attribute", "listed", "value")
        .agg(*[F.sum(name).alias(name) for name in aggregates])
        .select("attribute", "listed", "value", *measure_cols)
    )


def expand_measures(measures: Sequence[str]) -> tuple[dict[str, Column], list[Column]]:
    """Return the required additive aggregates and the measure expressions built on them."""
    aggregates: dict[str, Column] = {}

    def resolve(name: str) -> Column:
        if name in ADDITIVE_MEASURES:
            if name not in aggregates:
                aggregates[name] = ADDITIVE_MEASURES[name]()
            return F.col(name)
        if name in MEAN_MEASURES:
            value = MEAN_MEASURES[name]()
            aggregates.update(
                {f"{name}_sum": F.sum(value), f"{name}_count": F.count(value)}
            )
            return ratio(f"{name}_sum", f"{name}_count")
        if name in DERIVED_MEASURES:
            formula, inputs = DERIVED_MEASURES[name]
            return formula(*map(resolve, inputs))
        valid_names = ", ".join([*ADDITIVE_MEASURES, *MEAN_MEASURES, *DERIVED_MEASURES])
        raise ValueError(f"unknown measure {name!r}; choose from {valid_names}")

    return aggregates, [resolve(name).alias(name) for name in measures]
