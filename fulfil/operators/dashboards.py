"""Aggregate tables for the dashboard's KPI cards, charts and slicers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.aggregates import mean, total
from fulfil.functions.dates import month_start, year_quarter
from fulfil.functions.numeric import ratio_or_zero, rounded, to_stable_decimal
from fulfil.functions.orders import coalesce_false, label
from fulfil.operators.measures import (
    evaluate,
    evaluate_by_attribute,
    evaluate_subtotals,
    expand_measures,
)
from fulfil.operators.stock import ORDER_SORT_COLUMNS, STOCK_KEY
from fulfil.primitives.grouping import (
    cube,
    is_total,
    pooled_label,
    rollup,
    aggregate_grouping_sets,
)
from fulfil.sources.files import materialize_summary

ALL_REGIONS_GRANT = "*"

# KPI cards computed from orders, by dashboard page.
PAGE_CARDS = {
    "Executive": (
        "total_orders",
        "total_revenue",
        "total_profit",
        "profit_margin",
        "on_time_rate",
    ),
    "Inventory": ("fill_rate", "stockout_rate", "backorders"),
    "Warehouse": ("perfect_order_rate", "avg_processing_days"),
    "Logistics": (
        "logistics_cost",
        "logistics_cost_share",
        "on_time_rate",
        "late_deliveries",
    ),
    "Forecast": ("forecast_accuracy_pct", "mape", "forecast_bias"),
    "Supplier": ("return_rate",),
}
_CARD_MEASURES = tuple(
    dict.fromkeys(name for names in PAGE_CARDS.values() for name in names)
)

# KPI cards computed from current inventory and supplier master data.
_ADDITIONAL_CARDS = {
    "Inventory": ("inventory_value", "summed_readings_value"),
    "Warehouse": ("warehouse_utilization",),
    "Supplier": ("avg_supplier_lead_time", "avg_supplier_defect_rate"),
}

# Dimension attributes that the dashboard groups by, as name -> (table, column).
ATTRIBUTES = {
    "brand": ("dim_products", "brand"),
    "catalogue_category": ("dim_products", "category"),
    "hub_city": ("dim_warehouses", "hub_city"),
    "warehouse_region": ("dim_warehouses", "region"),
    "supplier_name": ("dim_suppliers", "supplier_name"),
    "customer_region": ("dim_customers", "customer_region"),
    "customer_city": ("dim_customers", "customer_city"),
}


class Slicers(NamedTuple):
    """Selected values for each slicer, e.g. ``["2024-Q1"]``. An empty selection applies no filter."""

    year_quarter: Sequence[str] = ()
    region: Sequence[str] = ()
    category: Sequence[str] = ()

    def admit(self, *fields: str) -> Column:
        """Build the filter predicate for the given slicers (all three by default)."""
        selections = {field: getattr(self, field) for field in fields or self._fields}
        predicates = [
            F.col(field).isin(*values) for field, values in selections.items() if values
        ]
        return reduce(and_, predicates, F.lit(True))


NO_FILTERS = Slicers()
SLICER_COLUMNS = Slicers._fields


def _with_slicer_columns(orders: DataFrame) -> DataFrame:
    label_columns = {name: label(name) for name in ("region", "category")}
    return orders.withColumns(
        {"year_quarter": year_quarter("order_date"), **label_columns}
    )


def _round_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: rounded(column, 2) for column in columns})


def sales_kpi_cube(orders: DataFrame) -> DataFrame:
    """Compute executive and cost measures over a cube of quarter, region and category."""
    monetary_measures = [
        "total_revenue",
        "total_profit",
        "logistics_cost",
        "warehouse_cost",
    ]
    measures = [
        "total_orders",
        "valid_orders",
        *monetary_measures,
        "profit_margin",
        "cancelled_rate",
        "avg_order_value",
        "logistics_cost_share",
        "logistics_cost_per_order",
    ]
    cells = evaluate_subtotals(
        _with_slicer_columns(orders), measures, cube(*SLICER_COLUMNS)
    )
    return _round_to_cents(cells, *monetary_measures).select(
        "pooled", *map(pooled_label, SLICER_COLUMNS), *measures
    )


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Compute on-time, delivery time and perfect order KPIs per month and region."""
    measures = [
        "delivered_orders",
        "on_time_deliveries",
        "late_deliveries",
        "on_time_rate",
        "avg_delivery_days",
        "avg_late_delay_days",
        "perfect_order_rate",
    ]
    month = month_start("order_date").alias("month_start")
    return evaluate(orders, measures, by=[month, label("region")])


def inventory_kpis(orders: DataFrame) -> DataFrame:
    """Compute fill rate vs. target, stockouts, backorders and returns, per category and overall."""
    service_measures = [
        "stockout_rate",
        "backorders",
        "return_rate",
        "fulfillment_rate",
    ]
    labelled = orders.withColumn("category", label("category"))
    measures = ["fill_rate", *service_measures]
    return evaluate_subtotals(
        labelled, measures, rollup("category"), always_total=True
    ).select(
        is_total(),
        pooled_label("category"),
        "fill_rate",
        coalesce_false(
            to_stable_decimal("fill_rate") >= F.lit(policy.FILL_RATE_TARGET)
        ).alias("meets_target"),
        *service_measures,
    )


def chart_series(orders: DataFrame, slicers: Slicers = NO_FILTERS) -> DataFrame:
    """Return line, bar, map and scatter chart data, with one row per ``axis`` and ``value``."""
    axis_names = (
        "category",
        "region",
        "carrier",
        "transportation_mode",
        "warehouse_id",
        "supplier_id",
    )
    axes = {
        "month": month_start("order_date"),
        **{name: label(name) for name in axis_names},
    }
    monetary_measures = ["total_revenue", "total_profit", "logistics_cost"]
    measures = [
        "total_orders",
        *monetary_measures,
        "total_demand",
        "logistics_cost_per_order",
        "late_deliveries",
        "on_time_rate",
        "avg_demand",
        "avg_forecast_demand",
        "forecast_accuracy_pct",
        "fill_rate",
        "perfect_order_rate",
        "return_rate",
    ]
    filtered_orders = (
        _with_slicer_columns(orders).filter(slicers.admit()).withColumns(axes)
    )
    points = evaluate_subtotals(filtered_orders, measures, [[axis] for axis in axes])
    return _round_to_cents(points, *monetary_measures).select(
        F.coalesce(*[F.when(F.col(axis).isNotNull(), axis) for axis in axes]).alias(
            "axis"
        ),
        F.coalesce(*[F.col(axis).cast("string") for axis in axes]).alias("value"),
        *measures,
    )


def measures_by_attribute(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the main measures by each of the ``ATTRIBUTES``, looked up in the dimension tables."""
    scales = {"total_revenue": 3, "logistics_cost": 3, "total_profit": 2}
    rates = ["on_time_rate", "perfect_order_rate", "fill_rate", "return_rate", "mape"]
    measures = ["total_orders", *scales, "profit_margin", "avg_order_value", *rates]
    aggregated = evaluate_by_attribute(orders, dimensions, measures, ATTRIBUTES)
    return aggregated.withColumns(
        {name: rounded(name, scale) for name, scale in scales.items()}
    )


def _stock_cells(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate inventory, assigning each current stock level to its latest order's slicer cell.

    ``summed_readings_value`` counts the inventory once per order, to show how much a naive sum
    would overstate it.
    """
    readings = orders.groupBy(*STOCK_KEY, *SLICER_COLUMNS).agg(
        F.max(F.struct(*ORDER_SORT_COLUMNS, "inventory_level")).alias("last"),
        F.sum("inventory_level").alias("all_readings"),
    )
    is_current = (
        F.row_number().over(Window.partitionBy(*STOCK_KEY).orderBy(F.desc("last"))) == 1
    )
    level = F.col("level")
    cost = F.col("base_procurement_cost")
    known_warehouses = warehouses.select("warehouse_id", F.lit(True).alias("listed"))
    return (
        readings.withColumn("level", F.when(is_current, F.col("last.inventory_level")))
        .join(products.select("product_id", cost), "product_id", "left")
        .groupBy("warehouse_id", *SLICER_COLUMNS)
        .agg(
            total(level).alias("stored_units"),
            total(level * cost).alias("inventory_value"),
            total(F.col("all_readings") * cost).alias("summed_readings_value"),
        )
        .join(known_warehouses, "warehouse_id", "left")
        .withColumn("stored_units", F.when(F.col("listed"), F.col("stored_units")))
        .drop("warehouse_id", "listed")
    )


def _cell_aggregates(cells: DataFrame) -> dict[str, Column]:
    return {name: total(name) for name in cells.drop(*SLICER_COLUMNS).columns}


def slicer_cells(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Pre-aggregate card totals by quarter, region and category, to be summed for any selection."""
    orders, (totals, _) = _with_slicer_columns(orders), expand_measures(_CARD_MEASURES)
    order_cells = orders.groupBy(*SLICER_COLUMNS).agg(
        *[expr.alias(name) for name, expr in totals.items()]
    )
    stock_cells = _stock_cells(
        orders, dimensions["dim_products"], dimensions["dim_warehouses"]
    )
    combined = order_cells.unionByName(stock_cells, allowMissingColumns=True)
    cells = combined.groupBy(*SLICER_COLUMNS).agg(
        *[x.alias(name) for name, x in _cell_aggregates(combined).items()]
    )
    return materialize_summary(cells, "slicer-cells")


def _card_measure_columns(capacity: Column, suppliers: DataFrame) -> list[Column]:
    """Build all card measures from aggregated cells. Slicers do not filter supplier master data."""
    return [
        *expand_measures(_CARD_MEASURES)[1],
        *[rounded(name, 4).alias(name) for name in _ADDITIONAL_CARDS["Inventory"]],
        ratio_or_zero("stored_units", capacity).alias("warehouse_utilization"),
        suppliers.agg(mean("avg_lead_time_days"))
        .scalar()
        .alias("avg_supplier_lead_time"),
        suppliers.agg(mean("defect_rate")).scalar().alias("avg_supplier_defect_rate"),
    ]


def build_slicer_cube(
    cells: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute all card measures for every combination of the three slicers that has orders.

    Utilization is the inventory at warehouses in ``dim_warehouses`` divided by the total capacity
    of the region's warehouses.
    """
    capacities = (
        dimensions["dim_warehouses"].rollup("region").agg(F.sum("capacity_units"))
    )
    capacities = capacities.toDF("capacity_region", "capacity")
    measure_columns = _card_measure_columns(
        F.col("capacity"), dimensions["dim_suppliers"]
    )
    return (
        aggregate_grouping_sets(cells, cube(*SLICER_COLUMNS), _cell_aggregates(cells))
        .join(capacities, F.col("region").eqNullSafe(F.col("capacity_region")), "left")
        .select("pooled", *map(pooled_label, SLICER_COLUMNS), *measure_columns)
    )


def kpi_cards_from_cells(
    cells: DataFrame, dimensions: Mapping[str, DataFrame], slicers: Slicers
) -> DataFrame:
    """Return the KPI cards of all six pages for a selection, one row per ``page`` and ``measure``."""

    def build_card(page: str, measure: str) -> Column:
        value = F.col(measure).cast("double").alias("value")
        return F.struct(
            F.lit(page).alias("page"), F.lit(measure).alias("measure"), value
        )

    selected_warehouses = dimensions["dim_warehouses"].filter(slicers.admit("region"))
    capacity = selected_warehouses.agg(F.sum("capacity_units")).scalar()
    pages = [*PAGE_CARDS.items(), *_ADDITIONAL_CARDS.items()]
    return (
        cells.filter(slicers.admit())
        .agg(*[expr.alias(name) for name, expr in _cell_aggregates(cells).items()])
        .select(*_card_measure_columns(capacity, dimensions["dim_suppliers"]))
        .select(
            F.inline(
                F.array(
                    *[build_card(page, name) for page, names in pages for name in names]
                )
            )
        )
    )


def kpi_cards(
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Compute the KPI cards of all six pages. For multiple selections, reuse ``slicer_cells``."""
    return kpi_cards_from_cells(slicer_cells(orders, dimensions), dimensions, slicers)


def _effective_grants(grants: DataFrame) -> DataFrame:
    """Return each user's distinct grants as ``scope``. An all-regions grant supersedes the others."""
    is_wildcard = F.col("scope") == ALL_REGIONS_GRANT
    return (
        grants.filter(F.col("region").isNotNull())
        .select("user_name", F.col("region").alias("scope"))
        .withColumn(
            "sees_all", F.max(is_wildcard).over(Window.partitionBy("user_name"))
        )
        .filter(is_wildcard | ~F.col("sees_all"))
        .select("user_name", "scope")
        .distinct()
    )


def visible_orders(orders: DataFrame, grants: DataFrame, user_name: str) -> DataFrame:
    """Apply row-level security to orders for one user. The result can feed any other report."""
    user_grants = grants.filter(F.col("user_name") == user_name)
    allowed_regions = user_grants.agg(F.collect_set("region")).scalar()
    return orders.filter(
        F.arrays_overlap(allowed_regions, F.array("region", F.lit(ALL_REGIONS_GRANT)))
    )


def secured_region_kpis(orders: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute order count and revenue per user and category, limited to the user's granted regions.

    Orders are aggregated by region and category before joining grants, to avoid a per-user fan-out.
    """
    cells = evaluate(
        orders, ["total_orders", "total_revenue"], by=["region", label("category")]
    )
    scopes = F.array_distinct(F.array("region", F.lit(ALL_REGIONS_GRANT)))
    user_revenue = F.sum("revenue").over(Window.partitionBy("user_name"))
    return (
        cells.withColumn("scope", F.explode(scopes))
        .join(_effective_grants(grants), "scope")
        .groupBy("user_name", "category")
        .agg(
            F.sum("total_orders").alias("visible_orders"),
            rounded(F.sum("total_revenue"), 2).alias("revenue"),
        )
        .withColumn("revenue_share", ratio_or_zero("revenue", user_revenue))
    )
