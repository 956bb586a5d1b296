"""Outlier detection using the interquartile range (IQR).

Fences are computed per category, since a price that is extreme for groceries is normal for phones.
Outliers are flagged and never removed: a bulk order is a business event, not bad data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions.numeric import ratio, rounded
from fulfil.functions.orders import coalesce_false, label
from fulfil.policy import OUTLIER_COLUMNS, OUTLIER_IQR_MULTIPLIER
from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from fulfil.sources.files import materialize_summary


def exact_fences(
    orders: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Compute interpolated quartiles and IQR fences per category and column."""
    labelled = orders.withColumn("category", label("category"))
    return _with_fences(exact_quantiles(labelled, columns, QUARTILES, by=["category"]))


def approx_fences(
    orders: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Approximate ``exact_fences`` with mergeable sketches, in one pass instead of two."""
    labelled = orders.withColumn("category", label("category"))
    estimates = approx_quantiles(labelled, columns, QUARTILES, by=["category"])
    return _with_fences(
        estimates.withColumns({name: rounded(name, 4) for name in QUARTILES})
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    """Add fences and materialize, so all consumers see the same estimates and actual table size."""
    fence_offset = (F.col("q3") - F.col("q1")) * F.lit(OUTLIER_IQR_MULTIPLIER)
    fences = quartiles.select(
        "category",
        "column_name",
        "q1",
        "q3",
        (F.col("q1") - fence_offset).alias("lower_fence"),
        (F.col("q3") + fence_offset).alias("upper_fence"),
    )
    return materialize_summary(fences, "outlier-fences")


def flag_outliers(
    orders: DataFrame, fences: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Add ``<column>_outlier`` flags for values strictly outside their category's fences.

    Orders without a category are treated as one group and returned with the category 'Unknown'.
    """

    def pivot_fence(column: str, side: str) -> Column:
        column_fence = F.when(F.col("column_name") == column, F.col(f"{side}_fence"))
        return F.max(column_fence).alias(f"{column}_{side}")

    def is_outlier(column: str) -> Column:
        in_bounds = F.col(column).between(
            F.col(f"{column}_lower"), F.col(f"{column}_upper")
        )
        return coalesce_false(~in_bounds).alias(f"{column}_outlier")

    bounds = fences.groupBy("category").agg(
        *[
            pivot_fence(column, side)
            for column in columns
            for side in ("lower", "upper")
        ]
    )
    labelled = orders.withColumn("category", label("category"))
    return join_lookup_tables(labelled, {"category": bounds}).select(
        *orders.columns, *map(is_outlier, columns)
    )


def outlier_rates(
    flagged: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Compute the count and percentage of outliers among each flagged column's non-null values."""

    def build_column_counts(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            F.count_if(f"{column}_outlier").alias("outliers"),
        )

    return (
        flagged.groupBy(*by)
        .agg(F.array(*map(build_column_counts, columns)).alias("tallies"))
        .select(*by, F.inline("tallies"))
        .withColumn("outlier_pct", ratio(F.col("outliers") * 100, "value_count"))
    )


def fence_report(orders: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the fences with exact outlier counts per category and column."""
    rates = outlier_rates(flag_outliers(orders, fences), by=["category"])
    return fences.join(rates, ["category", "column_name"]).select(
        "category",
        "column_name",
        "value_count",
        rounded("q1", 4).alias("q1"),
        rounded("q3", 4).alias("q3"),
        rounded("lower_fence", 5).alias("lower_fence"),
        rounded("upper_fence", 5).alias("upper_fence"),
        "outliers",
        "outlier_pct",
    )
