"""Export the dashboard data model as CSV datasets."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fulfil.functions.aggregates import row_count, total
from fulfil.jobs.outputs import run_concurrently
from fulfil.operators.enrichment import date_dimension
from fulfil.operators.quality import QualityError
from fulfil.sources.files import write_csv
from fulfil.sources.storage import Location

# Free-text column per dataset whose total length importers use as a control total.
CONTROL_COLUMNS = {
    "fact_orders": "carrier",
    "dim_products": "product_name",
    "dim_warehouses": "hub_city",
    "dim_suppliers": "supplier_name",
    "dim_customers": "customer_city",
    "dim_date": "month_name",
}


class ExportedTable(NamedTuple):
    """An exported table read back from storage, with its control totals.

    ``order_span`` holds the min and max order date in epoch days, if the table has that column.
    """

    rows: DataFrame
    row_count: int
    text_chars: int
    order_span: list[int | None]


def export(
    tables: Mapping[str, DataFrame], folder: Location
) -> dict[str, ExportedTable]:
    """Export the five star schema tables and a date dimension, verifying each CSV round trip.

    Each table is computed once and its files are parsed once. The date dimension needs only the
    min and max order date, which are collected while verifying the fact table.
    """
    writes = {
        name: partial(_write_and_verify, df, folder / name)
        for name, df in tables.items()
    }
    exported = run_concurrently(folder.spark, writes)
    date_range = pa.table(
        {"order_date": pa.array(exported["fact_orders"].order_span, pa.date32())}
    )
    dim_date = date_dimension(folder.spark.createDataFrame(date_range))
    return exported | {"dim_date": _write_and_verify(dim_date, folder / "dim_date")}


def export_summary(
    spark: SparkSession, exported: Mapping[str, ExportedTable]
) -> DataFrame:
    """Return each dataset's control totals: row count and total length of its control column."""
    totals = [
        (name, table.row_count, table.text_chars) for name, table in exported.items()
    ]
    columns = ["data_set", "row_count", "text_chars"]
    return spark.createDataFrame(pa.table(list(zip(*totals, strict=True)), columns))


def fingerprint(table: DataFrame) -> list[Column]:
    """Return row count and row hash sum aggregates for comparing tables without a shuffle."""
    # xxhash64 skips nulls, so also hash each column's null indicator.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(20,0)"
    )
    return [row_count().alias("rows"), total(row_hash).alias("hashes")]


def _write_and_verify(table: DataFrame, target: Location) -> ExportedTable:
    write_metrics = Observation()
    exported_df = write_csv(table.observe(write_metrics, *fingerprint(table)), target)
    char_count = total(F.length(CONTROL_COLUMNS[target.name])).alias("chars")
    date_aggs = (F.min, F.max) if "order_date" in exported_df.columns else ()
    date_range = F.array(*[F.unix_date(agg("order_date")) for agg in date_aggs]).alias(
        "span"
    )
    read_metrics = exported_df.agg(
        *fingerprint(exported_df), char_count, date_range
    ).first()
    if any(read_metrics[name] != value for name, value in write_metrics.get.items()):
        raise QualityError(f"{target.path} does not read back as it was exported")
    return ExportedTable(
        exported_df, read_metrics.rows, read_metrics.chars, read_metrics.span
    )
