"""Resumable full refresh that builds every table and report from the raw input.

Each stage reconciles its output against its input before the output is published.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.numeric import ratio, rounded
from fulfil.jobs import cleaning, reports, star_schema
from fulfil.jobs.outputs import run_concurrently
from fulfil.jobs.run_log import RowCounts, RunLog, row_counts
from fulfil.operators.measures import evaluate
from fulfil.operators.quality import QualityError
from fulfil.sources.files import read_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import DIMENSION_KEYS
from fulfil.sources.storage import Location


def full_refresh(inputs: Inputs, out: Location, strict: bool = False) -> DataFrame:
    """Clean the orders, run the analytics jobs, load the star schema and return headline KPIs."""
    sources = [inputs.location(name) for name in ("raw_orders", *DIMENSION_KEYS)]
    if any(source.contains(out) or out.contains(source) for source in sources):
        raise ValueError("the output folder must not overlap the input tables")
    run_signature = repr(
        [strict, *[(source.uri, source.signature()) for source in sources]]
    )
    run_log = RunLog(out, hashlib.sha256(run_signature.encode()).hexdigest()[:12])

    cleaned = read_table(
        run_log.stage("cleaning", partial(_run_cleaning, inputs, strict))
        / "clean_orders"
    )
    control = _control_totals(cleaned)
    downstream_jobs = {
        "inventory": _run_inventory,
        "logistics": _run_logistics,
        "forecasting": _run_forecasting,
        "star_schema": _load_star_schema,
    }
    stages = {
        name: partial(run_log.stage, name, partial(job, inputs, cleaned, control))
        for name, job in downstream_jobs.items()
    }
    folders = run_concurrently(out.spark, stages)
    run_log.complete()
    return headline_kpis(star_schema.open_star(folders["star_schema"])["fact_orders"])


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Return one row with overall order count, revenue, profit, fill rate and on-time rate."""
    measures = ["total_orders", "total_revenue", "total_profit", "fill_rate"]
    return evaluate(fact, [*measures, "on_time_deliveries", "delivered_orders"]).select(
        "total_orders",
        rounded("total_revenue", 3).alias("total_revenue"),
        rounded("total_profit", 2).alias("total_profit"),
        (F.col("fill_rate") * 100).alias("fill_rate_pct"),
        ratio(F.col("on_time_deliveries") * 100, "delivered_orders").alias(
            "on_time_pct"
        ),
    )


def _control_totals(cleaned: DataFrame) -> Row:
    """Compute the control totals for downstream reconciliation in a single scan."""
    return cleaned.agg(
        row_count().alias("orders"),
        F.count_if(order.is_delivered()).alias("deliveries"),
        total("selling_price", where=order.is_valid()).alias("revenue"),
    ).first()


def _run_cleaning(inputs: Inputs, strict: bool, folder: Location) -> RowCounts:
    orders = inputs.staged("raw_orders")
    counts = row_counts(cleaning.clean_orders(orders, folder, strict))
    _reconcile("cleaned orders", counts["clean_orders"], orders.count())
    return counts


def _run_inventory(
    inputs: Inputs, cleaned: DataFrame, control: Row, folder: Location
) -> RowCounts:
    outputs = reports.inventory_reports(
        cleaned, inputs.products, inputs.suppliers, folder
    )
    _reconcile(
        "classified revenue",
        _sum(outputs["inventory_report"], "revenue"),
        control.revenue,
    )
    return row_counts(outputs)


def _run_logistics(
    inputs: Inputs, cleaned: DataFrame, control: Row, folder: Location
) -> RowCounts:
    outputs = reports.logistics_reports(cleaned, inputs.warehouses, folder)
    by_region = outputs["delivery_performance"].filter(F.col("dimension") == "Region")
    _reconcile("reported deliveries", _sum(by_region, "orders"), control.deliveries)
    return row_counts(outputs)


def _run_forecasting(
    _inputs: Inputs, cleaned: DataFrame, control: Row, folder: Location
) -> RowCounts:
    outputs = reports.forecast_reports(cleaned, folder)
    _reconcile(
        "monthly orders",
        _sum(outputs["monthly_trends"], "total_orders"),
        control.orders,
    )
    return row_counts(outputs)


def _load_star_schema(
    inputs: Inputs, cleaned: DataFrame, control: Row, folder: Location
) -> RowCounts:
    counts = row_counts(star_schema.load(cleaned, inputs.dimensions, folder))
    _reconcile("fact rows", counts["fact_orders"], control.orders)
    return counts


def _reconcile(metric: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise QualityError(
            f"{metric}: {actual} in the output, but {expected} in the input"
        )


def _sum(df: DataFrame, column: str) -> object:
    return df.agg(total(column)).first()[0]
