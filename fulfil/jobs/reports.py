"""Analytics jobs, each of which writes its reports to a new folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fulfil.jobs.outputs import Outputs, write_reports, write_tables
from fulfil.operators import (
    dashboards,
    delivery,
    freight,
    procurement,
    replenishment,
    revenue,
    seasonality,
)
from fulfil.operators.forecast_quality import forecast_accuracy
from fulfil.operators.risk_models import evaluate_scores
from fulfil.operators.warehouses import scorecard_aggregates, warehouse_performance
from fulfil.policy import DEFAULT_ORDERING_ASSUMPTIONS, OrderingAssumptions
from fulfil.primitives.grouping import summarize
from fulfil.sources.files import write_table
from fulfil.sources.storage import Location, scratch_folder

# Numeric columns read by each job. A standalone job can skip cleaning the others.
INVENTORY_NUMERIC_COLUMNS = ("selling_price", "demand", "inventory_level")
_BILLING_COLUMNS = ("selling_price", "shipping_cost", "warehouse_cost")
LOGISTICS_NUMERIC_COLUMNS = (*_BILLING_COLUMNS, "distance_km", "inventory_level")
FORECAST_NUMERIC_COLUMNS = (
    *_BILLING_COLUMNS,
    "procurement_cost",
    "demand",
    "forecast_demand",
)


def inventory_reports(
    cleaned: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    folder: Location,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> Outputs:
    """Write the per-product inventory report and its ABC class, demand and reorder summaries."""
    inventory = replenishment.inventory_report(
        cleaned, products, suppliers, assumptions
    )
    with scratch_folder(folder.spark, "inventory") as scratch:
        report = write_table(inventory, scratch)
        return write_reports(
            folder,
            inventory_report=report.orderBy(report.revenue.desc(), "product_id"),
            abc_classes=replenishment.class_totals(report).orderBy("abc_class"),
            demand_profile=replenishment.demand_profile(report),
            reorder_share=replenishment.reorder_share(report),
        )


def logistics_reports(
    cleaned: DataFrame, warehouses: DataFrame, folder: Location
) -> Outputs:
    """Write the delivery performance, shipping cost, warehouse scorecard and top delay reports.

    The orders are scanned twice: for the aggregates all four reports share, and for stock levels.
    """
    aggregates = (
        delivery.performance_aggregates()
        | delivery.delay_rank_aggregates()
        | freight.cost_aggregates()
        | scorecard_aggregates()
    )
    route_totals = summarize(
        cleaned, ["warehouse_id", *freight.ROUTE_KEY, "order_status"], aggregates
    )
    return write_reports(
        folder,
        delivery_performance=delivery.delivery_performance(route_totals, summed=True),
        logistics_cost_summary=freight.logistics_cost_summary(
            route_totals, summed=True
        ),
        warehouse_performance=warehouse_performance(cleaned, warehouses, route_totals),
        most_delayed=delivery.most_delayed(route_totals, summed=True),
    )


def forecast_reports(cleaned: DataFrame, folder: Location) -> Outputs:
    """Write reports on trends, planner forecast accuracy and next quarter's demand.

    The orders are scanned twice: for the daily totals used by all time series, and for accuracy.
    """
    aggregates = revenue.monthly_aggregates() | revenue.regional_aggregates()
    daily_totals = summarize(cleaned, ["order_date", "region"], aggregates)
    demand = daily_totals.select(
        "order_date", daily_totals.total_demand.alias("demand")
    )
    reports = write_reports(
        folder,
        monthly_trends=revenue.monthly_trends(daily_totals, summed=True),
        regional_trends=revenue.regional_trends(daily_totals, summed=True),
        forecast_accuracy=forecast_accuracy(cleaned),
        weekly_decomposition=seasonality.weekly_decomposition(demand, ()).orderBy(
            "week_end"
        ),
        demand_outlook=seasonality.network_outlook(demand),
    )
    forecast = seasonality.next_quarter(reports["demand_outlook"])
    return reports | write_reports(folder, next_quarter_forecast=forecast)


def procurement_reports(plan_lines: DataFrame, folder: Location) -> Outputs:
    """Write the purchase plan, plus purchase orders and their lines with A-class products first."""
    tables = write_tables(folder, purchase_plan=plan_lines)
    order_lines = tables["purchase_plan"].filter("units > 0")
    order_key = procurement.PURCHASE_ORDER_KEY
    return tables | write_reports(
        folder,
        purchase_orders=procurement.purchase_orders(order_lines).orderBy(
            "priority", *order_key
        ),
        purchase_order_lines=order_lines.orderBy(*order_key, "abc_class", "product_id"),
    )


def dashboard_reports(
    cleaned: DataFrame,
    dimensions: Mapping[str, DataFrame],
    folder: Location,
    slicers: dashboards.Slicers = dashboards.NO_FILTERS,
) -> Outputs:
    """Write KPIs for every slicer combination, plus the cards and charts for ``slicers``."""
    cells = dashboards.slicer_cells(cleaned, dimensions)
    return write_reports(
        folder,
        dashboard_slices=dashboards.build_slicer_cube(cells, dimensions),
        kpi_cards=dashboards.kpi_cards_from_cells(cells, dimensions, slicers),
        chart_series=dashboards.chart_series(cleaned, slicers),
    )


def model_reports(
    scores: DataFrame, outcome: str, probability: str, folder: Location
) -> Outputs:
    """Write a risk model's scores and their ranking and goodness-of-fit metrics."""
    tables = write_tables(folder, scores=scores)
    metrics = evaluate_scores(tables["scores"], outcome, probability)
    return tables | write_reports(folder, model_quality=metrics)
