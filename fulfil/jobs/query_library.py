"""The fifteen business queries that run against a loaded star schema."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fulfil.jobs.outputs import Outputs, run_concurrently
from fulfil.operators import (
    delivery,
    freight,
    products,
    revenue,
    stock,
    suppliers,
    warehouses,
)
from fulfil.sources.files import write_csv
from fulfil.sources.storage import Location


class ReportSpec(NamedTuple):
    """A report function with its key columns and required dimension tables."""

    report: Callable[..., DataFrame]
    key: tuple[str, ...]
    dimensions: tuple[str, ...] = ()


def _stored_category_profit(fact: DataFrame) -> DataFrame:
    return revenue.category_profit(fact, margin=F.col("profit_margin_pct"))


_BY_WAREHOUSE = ("warehouse_id",), ("dim_warehouses",)
_BY_PRODUCT = ("product_id",), ("dim_products",)

REPORT_SPECS = {
    "warehouse_revenue_profit": ReportSpec(
        warehouses.revenue_and_profit, *_BY_WAREHOUSE
    ),
    "shipping_cost_tiers": ReportSpec(
        freight.cost_tiers, ("carrier", "transportation_mode")
    ),
    "delivery_time_by_region": ReportSpec(
        delivery.delivery_time_by_region, ("is_total", "region")
    ),
    "fill_rate_by_category": ReportSpec(stock.fill_rate_by_category, ("category",)),
    "inventory_turnover": ReportSpec(products.inventory_turnover, *_BY_PRODUCT),
    "late_rate_by_region_carrier": ReportSpec(
        delivery.late_rate_by_region_carrier, ("region", "carrier")
    ),
    "stock_availability": ReportSpec(stock.availability, ("warehouse_id",)),
    "supplier_return_rates": ReportSpec(
        suppliers.return_rates, ("supplier_id",), ("dim_suppliers",)
    ),
    "warehouse_utilization": ReportSpec(warehouses.utilization, *_BY_WAREHOUSE),
    "monthly_revenue_growth": ReportSpec(revenue.monthly_growth, ("sales_month",)),
    "costliest_routes": ReportSpec(freight.costliest_routes, freight.ROUTE_KEY),
    "region_delay_rank": ReportSpec(delivery.region_delay_rank, ("region",)),
    "category_profit": ReportSpec(_stored_category_profit, ("category",)),
    "carrier_cost_share": ReportSpec(freight.carrier_cost_share, ("carrier",)),
    "top_products_cumulative_share": ReportSpec(
        products.top_products_cumulative_share, *_BY_PRODUCT
    ),
}


def answer(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Run the named query against the tables returned by ``star_schema.open_star``."""
    if name not in REPORT_SPECS:
        raise ValueError(
            f"a loaded star answers these queries: {', '.join(REPORT_SPECS)}"
        )
    spec = REPORT_SPECS[name]
    return spec.report(
        tables["fact_orders"], *[tables[dim_name] for dim_name in spec.dimensions]
    )


def write_query_reports(tables: Mapping[str, DataFrame], folder: Location) -> Outputs:
    """Write each query result as a CSV report named after the query."""

    def write(name: str) -> DataFrame:
        return write_csv(answer(tables, name), folder / name)

    return run_concurrently(
        folder.spark, {name: partial(write, name) for name in REPORT_SPECS}
    )


def unpivot_metrics(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric result columns into one long table for comparison with other reports."""

    def to_metric_struct(column: str) -> Column:
        value = F.col(column).cast("decimal(28,4)").alias("value")
        return F.struct(F.lit(column).alias("column_name"), value)

    def unpivot_result(name: str, df: DataFrame) -> DataFrame:
        key_parts = [F.col(column).cast("string") for column in REPORT_SPECS[name].key]
        key = F.concat_ws(
            "|", *[F.regexp_replace(part, r"[|\\]", r"\\$0") for part in key_parts]
        )
        metric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        metrics = F.inline(F.array(*map(to_metric_struct, metric_cols)))
        return df.select(F.lit(name).alias("query_name"), key.alias("row_key"), metrics)

    return reduce(
        DataFrame.union, [unpivot_result(*entry) for entry in results.items()]
    )
