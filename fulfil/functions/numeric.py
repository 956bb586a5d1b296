"""Numeric expressions that follow the reporting conventions.

Monetary values stay decimal, so sums do not depend on partitioning. Values are rounded once, from
the exact value, with ties away from zero. Division by zero returns null unless the function name
indicates otherwise.
"""

from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int | float | Decimal

# Dividing two values of this type keeps twelve decimal places; wider types would leave only six.
_DIVISION_TYPE = "decimal(26,4)"


def operand(value: Operand) -> Column:
    """Convert to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def rounded(value: Operand, scale: int) -> Column:
    """Round to a decimal with ``scale`` decimal places."""
    return operand(value).cast(f"decimal(24,{scale})")


def round_to_integer(value: Operand) -> Column:
    """Round to the nearest integer."""
    return rounded(value, 0).cast("bigint")


def to_stable_decimal(value: Operand) -> Column:
    """Cast a double to decimal, removing floating-point error so that ties round correctly."""
    return operand(value).cast("decimal(38,11)")


def decimal_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide as decimals, keeping enough precision to round to any report scale."""
    return F.try_divide(
        operand(numerator).cast(_DIVISION_TYPE),
        operand(denominator).cast(_DIVISION_TYPE),
    )


def rounded_ratio(numerator: Operand, denominator: Operand, scale: int) -> Column:
    return rounded(decimal_divide(numerator, denominator), scale)


def percent(numerator: Operand, denominator: Operand, scale: int = 1) -> Column:
    return rounded_ratio(operand(numerator) * 100, denominator, scale)


def floor_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return F.call_function(
        "div", operand(numerator), F.nullifzero(operand(denominator))
    )


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        operand(numerator).cast("double"), operand(denominator).cast("double")
    )


def ratio_or_zero(numerator: Operand, denominator: Operand) -> Column:
    """Divide using the dashboard convention: a zero denominator or null operand returns 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def growth_rate(current: Operand, previous: Operand) -> Column:
    """Return the relative change from ``previous``, or 0 if ``previous`` is null or 0."""
    return ratio_or_zero(operand(current) - operand(previous), previous)


def coalesce_zero(value: Operand) -> Column:
    return F.coalesce(operand(value), F.lit(0))


def clip_lower(value: Operand, lower: Operand) -> Column:
    """Clip to a lower bound. Unlike ``greatest``, this preserves nulls."""
    value = operand(value)
    lower = operand(lower)
    return F.when(value < lower, lower).otherwise(value)


def clip(value: Operand, lower: Operand, upper: Operand) -> Column:
    """Clip to the range ``[lower, upper]``, preserving nulls."""
    value = operand(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, operand(lower)), operand(upper))
    )


def root(value: Operand) -> Column:
    """Return the square root, or null instead of NaN for a negative value."""
    value = operand(value)
    return F.when(value >= 0, F.sqrt(value))


def map_lookup(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small mapping using CASE WHEN; return null for a missing key."""
    key = operand(key)
    (first_key, first_value), *rest = mapping.items()
    case_expr = F.when(key == first_key, first_value)
    for candidate, value in rest:
        case_expr = case_expr.when(key == candidate, value)
    return case_expr
