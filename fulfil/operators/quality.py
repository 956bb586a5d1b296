"""Data quality checks: nulls, validation rules, key integrity and duplicates."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.dates import month_start, year_month
from fulfil.functions.numeric import ratio, rounded
from fulfil.primitives.grouping import pooled_label
from fulfil.sources.schemas import DIMENSION_KEYS, STAR_TABLES

PLAUSIBLE_MARGIN_PCT = (-1000, 100)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


class QualityError(Exception):
    """Raised when data fails quality checks and must not be published."""


def _is_undelivered() -> Column:
    return order.has_status(*policy.UNDELIVERED_STATUSES)


def _is_implausible_margin() -> Column:
    """Check whether the margin, rounded to two decimals, is out of range, without dividing."""
    price = F.col("selling_price")
    scaled_profit = order.profit() * 100
    rounding_tolerance = Decimal("0.005")
    lower_bound = PLAUSIBLE_MARGIN_PCT[0] - rounding_tolerance
    upper_bound = PLAUSIBLE_MARGIN_PCT[1] + rounding_tolerance
    return (price > 0) & (
        (scaled_profit <= price * lower_bound) | (scaled_profit >= price * upper_bound)
    )


# Each rule returns its violation condition; an order passes if the condition is false or null.
RULES = {
    "missing_delivery_date": lambda: F.col("delivery_date").isNull()
    & ~_is_undelivered(),
    "ship_before_order": lambda: order.processing_days() < 0,
    "delivery_before_order": lambda: order.is_delivered() & (order.delivery_days() < 0),
    "delivery_before_ship": lambda: order.transit_days() < 0,
    "margin_out_of_range": _is_implausible_margin,
}


def null_bitmask(columns: Sequence[str]) -> Column:
    """Build a per-row bitmask of null columns, so nulls can still be counted after imputation."""
    bits = (
        f"CAST(`{column}` IS NULL AS BIGINT) * {2**n}"
        for n, column in enumerate(columns)
    )
    return F.expr(" + ".join(bits))


def null_count_aggregates(bitmask_col: str, columns: Sequence[str]) -> list[Column]:
    """Build the null audit aggregates from a column produced by ``null_bitmask``."""
    is_structural_null = F.col("delivery_date").isNull() & _is_undelivered()
    non_null_exprs = [
        f"count_if(getbit({bitmask_col}, {n}) = 0) AS `{name}`"
        for n, name in enumerate(columns)
    ]
    counts = row_count().alias("rows"), F.count_if(is_structural_null).alias(
        "never_arrived"
    )
    return [*counts, *map(F.expr, non_null_exprs)]


def null_audit(orders: DataFrame) -> DataFrame:
    """Count nulls per column that has any. Undelivered orders' null delivery dates are expected."""
    with_bitmask = orders.withColumn("_nulls", null_bitmask(orders.columns))
    return null_audit_from_counts(
        with_bitmask.agg(*null_count_aggregates("_nulls", orders.columns))
    )


def null_audit_from_counts(counts: DataFrame) -> DataFrame:
    """Build the null audit from the single-row result of ``null_count_aggregates``."""
    column_counts = counts.unpivot(
        ["rows", "never_arrived"], None, "column_name", "known"
    )
    null_count = F.col("rows") - F.col("known")
    structural_nulls = F.when(
        F.col("column_name") == "delivery_date", column_counts.never_arrived
    ).otherwise(0)
    return column_counts.filter(null_count > 0).select(
        "column_name",
        null_count.alias("null_count"),
        structural_nulls.alias("structural_nulls"),
        (null_count - structural_nulls).alias("unexpected_nulls"),
        ratio(null_count * 100, "rows").alias("null_pct"),
    )


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Return the full order rows that violate any rule, with the rule names in ``broken_rules``."""
    rule_checks = [F.when(is_violated(), name) for name, is_violated in RULES.items()]
    violated_rules = F.concat_ws(",", *rule_checks)
    return orders.filter(violated_rules != "").withColumn(
        "broken_rules", F.split(violated_rules, ",")
    )


def rule_summary(violations: DataFrame) -> DataFrame:
    """Summarize ``find_rule_violations`` output with one row per rule, including passing rules."""

    def summarize_rule(name: str) -> Column:
        is_violated = F.array_contains("broken_rules", name)
        return F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_violated).alias("violations"),
            (F.count_if(is_violated) == 0).alias("passed"),
            F.min(F.when(is_violated, F.col("order_id"))).alias("first_order_id"),
        )

    return violations.agg(F.array(*map(summarize_rule, RULES)).alias("rules")).select(
        F.inline("rules")
    )


def key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, duplicate primary keys and rows missing required values per star schema table."""

    def check_table(name: str) -> DataFrame:
        table_spec = STAR_TABLES[name]
        is_incomplete = reduce(
            or_, [F.isnull(column) for column in table_spec.required]
        )
        return (
            tables[name]
            .groupBy(table_spec.key)
            .agg(
                row_count().alias("rows"), F.count_if(is_incomplete).alias("incomplete")
            )
            .agg(
                F.lit(name).alias("table_name"),
                total("rows").alias("row_count"),
                F.count(table_spec.key).alias("distinct_keys"),
                F.count_if(F.col("rows") > 1).alias("repeated_keys"),
                total("incomplete").alias("incomplete_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(check_table, tables))


def orphan_keys(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return order and product foreign keys missing from their dimension table, with row counts."""

    def unpivot_keys(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "missing_key")

    foreign_keys = (
        unpivot_keys(orders, *DIMENSION_KEYS.values())
        .withColumn("source_table", F.lit("raw_orders"))
        .unionByName(
            unpivot_keys(dimensions["dim_products"], "supplier_id").withColumn(
                "source_table", F.lit("dim_products")
            )
        )
        .filter(F.col("missing_key").isNotNull())
        .groupBy("source_table", "column_name", "missing_key")
        .agg(row_count().alias("row_count"))
    )
    primary_keys = [
        unpivot_keys(dimensions[name], key) for name, key in DIMENSION_KEYS.items()
    ]
    return foreign_keys.join(
        reduce(DataFrame.unionByName, primary_keys),
        ["column_name", "missing_key"],
        "left_anti",
    ).select(*foreign_keys.columns)


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find groups of duplicate orders from the same customer and the revenue they overstate."""
    output_keys = ["customer_id", "product_id", "order_date"]
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy(*output_keys, "warehouse_id", "order_quantity", "selling_price")
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
            row_count().alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_order_id",
            "last_order_id",
            *output_keys,
            "copies",
            rounded((F.col("copies") - 1) * F.col("selling_price"), 2).alias(
                "excess_revenue"
            ),
        )
    )


def approx_distinct_counts(orders: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month and region, with all totals.

    HLL sketches are built once per month and region, then merged for the totals to avoid a rescan.
    """
    id_columns = {
        "distinct_orders": "order_id",
        "distinct_customers": "customer_id",
        "distinct_products": "product_id",
    }
    return (
        orders.groupBy(month_start("order_date").alias("month"), order.label("region"))
        .agg(
            row_count().alias("row_count"),
            *[
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            ],
        )
        .withColumn("order_month", year_month("month"))
        .cube("order_month", "region")
        .agg(
            F.grouping_id().cast("int").alias("pooled"),
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ],
        )
        .select(
            "pooled",
            pooled_label("order_month"),
            pooled_label("region"),
            "row_count",
            *id_columns,
        )
    )
