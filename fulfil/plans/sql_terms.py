"""DuckDB SQL fragments shared across queries."""

from decimal import Decimal

from pyspark.sql.types import NumericType, StringType

from fulfil.sources.schemas import ORDERS

VALID = "order_status IS DISTINCT FROM 'Cancelled'"
DELIVERED = "coalesce(order_status IN ('Delivered', 'Returned'), false)"
SLA = (
    "CASE transportation_mode "
    "WHEN 'Air' THEN 3 WHEN 'Road' THEN 6 WHEN 'Rail' THEN 5 WHEN 'Sea' THEN 9 END"
)
DELIVERY_DAYS = "(delivery_date - order_date)"
DELAY = f"CASE WHEN {DELIVERED} AND {DELIVERY_DAYS} - {SLA} IS NOT NULL THEN greatest({DELIVERY_DAYS} - {SLA}, 0) END"
LATE = f"coalesce({DELAY} > 0, false)"
LATE_FLAG = f"CASE WHEN {LATE} THEN 'Yes' ELSE 'No' END"
ON_TIME = f"({DELIVERED} AND NOT {LATE})"
RETURNED = "return_flag = 'Yes'"
COST = "(procurement_cost + shipping_cost + warehouse_cost)"
PROFIT = f"round(selling_price - {COST}, 2)"
FILL_RATE = (
    "CASE WHEN stock_issued IS NULL OR order_quantity IS NULL THEN NULL "
    "WHEN order_quantity <= 0 THEN 1 ELSE least(stock_issued::DOUBLE / order_quantity, 1) END"
)
ERROR = "(forecast_demand + 0::BIGINT - demand)"
MONTH = "date_trunc('month', order_date)::DATE"
NEWEST_FIRST = "ORDER BY order_date DESC, order_id DESC"


def coalesce_unknown(*columns: str) -> str:
    """Build a select list that replaces nulls in string columns with 'Unknown'."""
    return ", ".join(f"coalesce({column}, 'Unknown') AS {column}" for column in columns)


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)"


def decimal(expr: str, scale: int) -> str:
    """Round once to ``scale`` decimal places, with ties away from zero."""
    return f"round(({expr})::DECIMAL(38, 10), {scale})::DECIMAL(24, {scale})"


def exact_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Round the exact quotient to ``scale`` places, using integer division with one extra digit."""
    dividend, divisor = (
        f"(({expr})::DECIMAL(30, 4) * 10000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    scaled_quotient = (
        f"({dividend} * {10 ** (scale + 1)} // nullif({divisor}, 0))::DECIMAL(30, 0)"
    )
    return decimal(f"{scaled_quotient} * {Decimal(1).scaleb(-scale - 1)}", scale)


def exact_mean(expr: str, scale: int) -> str:
    return exact_ratio(f"sum({expr})", f"count({expr})", scale)


def percent(numerator: str, denominator: str, scale: int = 1) -> str:
    return exact_ratio(f"100 * ({numerator})::DECIMAL(30, 4)", denominator, scale)


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({ratio(numerator, denominator)}, 0)"


def calendar(unit: str, table: str = "raw_orders") -> str:
    """Build a date spine expression with one row per period start across the table's order dates."""
    start, end = (
        f"date_trunc('{unit}', {agg_func}(order_date))" for agg_func in ("min", "max")
    )
    periods = f"SELECT generate_series({start}, {end}, INTERVAL 1 {unit}) FROM {table}"
    return f"unnest(({periods}))::DATE"


def gap_filled_series(unit: str, key: str, measure: str) -> str:
    """Build a subquery of zero-filled ``amount`` totals per ``series`` and ``period``.

    ``t`` is the zero-based period index and ``n`` is the number of periods.
    """
    return f"""(
    SELECT series, period, {total("amount")} AS amount,
           row_number() OVER (PARTITION BY series ORDER BY period) - 1 AS t,
           count(*) OVER (PARTITION BY series) AS n
    FROM (SELECT series, {calendar(unit)} AS period
          FROM (SELECT DISTINCT coalesce({key}, 'Unknown') AS series FROM raw_orders))
    LEFT JOIN (SELECT coalesce({key}, 'Unknown') AS series, {measure} AS amount,
                      date_trunc('{unit}', order_date)::DATE AS period FROM raw_orders)
        USING (series, period)
    GROUP BY series, period)"""


def _percent_of_positive(numerator: str, denominator: str) -> str:
    return f"if({numerator} IS NULL, NULL, if({denominator} > 0, {percent(numerator, denominator, 2)}, 0))"


def _impute_column(column: str) -> str:
    data_type = ORDERS[column].dataType
    if isinstance(data_type, NumericType):
        decimal_expr = f"{column}::DECIMAL(18, 3)"
        return f"coalesce({decimal_expr}, (SELECT median({decimal_expr}) FROM raw_orders)) AS {column}"
    return coalesce_unknown(column) if isinstance(data_type, StringType) else column


MARGIN = _percent_of_positive(PROFIT, "selling_price")
FORECAST_ERROR_PCT = _percent_of_positive(f"abs({ERROR})", "demand")

# Orders with nulls imputed: 'Unknown' for strings, the column median for numbers.
IMPUTED_ORDERS = (
    f"(SELECT {', '.join(map(_impute_column, ORDERS.names))} FROM raw_orders)"
)

# The latest order per warehouse and product, and the latest with a non-null inventory level.
LAST_ORDERS = f"""(SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id {NEWEST_FIRST}) = 1)"""
LAST_READINGS = f"""(SELECT * FROM raw_orders WHERE inventory_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id {NEWEST_FIRST}) = 1)"""

# The deduplicated update feed, and the latest update per order.
UPDATES = "(SELECT DISTINCT * FROM order_updates)"
LATEST_UPDATES = """(SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY updated_at DESC, update_id DESC) = 1)"""

# Products with a valid supplier lead time, and their flat reorder policy parameters.
PLANNED_PRODUCTS = """(
    SELECT product_id, daily_demand_rate AS rate, avg_lead_time_days AS lead_days,
           greatest(0.3 * rate, 0.5) AS flat_std, greatest(20 * rate, 20) AS lot
    FROM dim_products JOIN dim_suppliers USING (supplier_id) WHERE avg_lead_time_days >= 0)"""


def flat_reorder_units(safety_factor: str) -> str:
    safety_stock = f"{safety_factor} * flat_std * sqrt(lead_days)::DECIMAL(24, 12)"
    return f"ceil(rate * lead_days + {safety_stock})::BIGINT"
