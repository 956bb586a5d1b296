"""Row-preserving data cleaning: null imputation and status reconciliation."""

from collections.abc import Collection, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fulfil import policy
from fulfil.functions.numeric import map_lookup, rounded
from fulfil.primitives.quantiles import MEDIAN, exact_quantiles
from fulfil.sources.schemas import widen_for_median

FillValues = Mapping[str, str | Decimal]

# Maps order status to delivery status; unlisted statuses default to "Pending".
_DELIVERY_STATUS = {
    "Delivered": "Delivered",
    "Returned": "Delivered",
    "In Transit": "In Transit",
    "Cancelled": "Cancelled",
}


def _columns_of_type(orders: DataFrame, data_type: type) -> list[str]:
    return [
        field.name for field in orders.schema if isinstance(field.dataType, data_type)
    ]


def compute_fill_values(orders: DataFrame) -> FillValues:
    """Compute fill values by column: 'Unknown' for strings and the exact median for numerics.

    Date columns and all-null numeric columns get no fill value.
    """
    fill_values = dict.fromkeys(_columns_of_type(orders, StringType), policy.UNKNOWN)
    if numeric_columns := _columns_of_type(orders, NumericType):
        fill_values.update(exact_quantiles(orders, numeric_columns, MEDIAN).collect())
    return fill_values


def impute(
    orders: DataFrame, fill_values: FillValues | None = None, **extra_columns: Column
) -> DataFrame:
    """Fill nulls. Numeric columns gain a decimal place, as a median may lie between two values.

    ``extra_columns`` are evaluated against the values before imputation.
    """
    fill_values = compute_fill_values(orders) if fill_values is None else fill_values

    def fill_nulls(column: str) -> Column:
        data_type = widen_for_median(orders.schema[column].dataType)
        value = F.col(column).cast(data_type)
        return (
            F.coalesce(value, F.lit(fill_values[column]).cast(data_type))
            if column in fill_values
            else value
        )

    return orders.withColumns(
        {column: fill_nulls(column) for column in orders.columns} | extra_columns
    )


def impute_selected(orders: DataFrame, numeric_columns: Collection[str]) -> DataFrame:
    """Drop unselected numeric columns before ``impute`` to avoid computing their medians."""
    return impute(
        orders.drop(*set(_columns_of_type(orders, NumericType)) - set(numeric_columns))
    )


def imputation_log(orders: DataFrame, fill_values: FillValues) -> DataFrame:
    """Build an audit log with one row per null that ``impute`` fills, including the fill value."""

    def build_log_entry(column: str) -> Column:
        value = fill_values[column]
        text, number = (value, None) if isinstance(value, str) else (None, value)
        entry = F.struct(
            F.lit(column).alias("column_name"),
            F.lit(text).cast("string").alias("filled_text"),
            rounded(F.lit(number), 3).alias("filled_number"),
        )
        return F.when(F.isnull(column), entry)

    return (
        orders.select(
            "order_id",
            F.explode(F.array(*map(build_log_entry, fill_values))).alias("cell"),
        )
        .filter(F.col("cell").isNotNull())
        .select("order_id", "cell.*")
    )


def _reconciled_status_columns(cutoff: date) -> dict[str, Column]:
    """Return expressions for the four status columns, reconciled as of the cutoff date."""
    status = F.when(F.col("delivery_date") > cutoff, "In Transit").otherwise(
        F.col("order_status")
    )
    is_undelivered = status.isin(*policy.UNDELIVERED_STATUSES)
    return {
        "order_status": status,
        "delivery_status": map_lookup(status, _DELIVERY_STATUS).otherwise("Pending"),
        "delivery_date": F.when(is_undelivered, None).otherwise(F.col("delivery_date")),
        "late_delivery_flag": F.when(is_undelivered, "No").otherwise(
            F.col("late_delivery_flag")
        ),
    }


def normalize_status(
    orders: DataFrame, cutoff: date = policy.REPORTING_CUTOFF
) -> DataFrame:
    """Make order status, delivery status, delivery date and late flag consistent.

    Orders with a delivery date after the cutoff are marked in transit. Undelivered orders get a
    null delivery date and a late flag of 'No'.
    """
    return orders.withColumns(_reconciled_status_columns(cutoff))


def status_repairs(
    orders: DataFrame, cutoff: date = policy.REPORTING_CUTOFF
) -> DataFrame:
    """Return the orders that ``normalize_status`` changes, with their new values."""
    reconciled_columns = _reconciled_status_columns(cutoff)
    after = F.struct(*[value.alias(name) for name, value in reconciled_columns.items()])
    return (
        orders.select(
            "order_id",
            F.struct(*reconciled_columns).alias("before"),
            after.alias("after"),
        )
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select("order_id", "after.*")
    )
