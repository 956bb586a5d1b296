"""Quantiles computed without a full sort or collecting a group into a single task.

Spark's ``percentile`` holds all distinct values of a group in one aggregation buffer. For exact
quantiles, a first pass instead builds a histogram of narrow logarithmic bins to find the few bins
that contain the target ranks. If such a bin has multiple distinct values, a second pass counts
each of them. Both passes use map-side aggregation and shuffle little more than a histogram. Bins
that may have high cardinality are ranked in slices.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions.aggregates import row_count
from fulfil.primitives.sequences import add_running_totals
from fulfil.primitives.sizes import is_broadcastable
from fulfil.primitives.slices import get_min_slice_rows
from fulfil.sources.files import materialize, materialize_summary

MEDIAN = {"median": Decimal("0.5")}
QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}

# Bins are 0.4% wide, so even 38-digit values of both signs need fewer than 45,000 bins.
_BINS_PER_LOG_UNIT = 256

# The relative rank error is at most 1 / 5,000 from the sketch plus 1 / 2,000 from its grid.
_SKETCH_ACCURACY = 5_000
_GRID_POINTS = 1_000
_SKETCHES_PER_GROUP = 256

_RANK_COLUMNS = ("rows", "below", "size")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to rows of ``by``, ``column_name`` and ``value``, dropping nulls."""
    unpivoted_df = df.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted_df.filter(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, Decimal],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles with linear interpolation.

    Returns one row per group and ``column_name`` that has a non-null value.
    ``quantiles`` maps each result column to its probability. Keys must not be null.
    """
    series_keys = [*by, "column_name"]
    histogram_df = (
        _bin_values(df, columns, by)
        .groupBy(*series_keys, "bin")
        .agg(
            row_count().alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    ranks = [
        round_fn(_quantile_position(p))
        for p in quantiles.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins_df = materialize_summary(
        _rank_bins(histogram_df, series_keys).filter(
            reduce(or_, map(_contains_rank, ranks))
        ),
        "quantile-bins",
    )
    is_single_value = F.col("low") == F.col("high")
    ranked_df = target_bins_df.filter(is_single_value).select(
        *series_keys, F.col("low").alias("value"), *_RANK_COLUMNS
    )
    multi_value_bins_df = target_bins_df.filter(~is_single_value)
    # Collect one row per column with the value range that the second pass must scan, if any.
    range_aggs = (
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("rows").alias("rows"),
    )
    if ranges := multi_value_bins_df.groupBy("column_name").agg(*range_aggs).collect():
        range_filters = {
            r.column_name: F.col(r.column_name).between(r.low, r.high) for r in ranges
        }
        candidates_df = df.filter(reduce(or_, range_filters.values())).withColumns(
            {
                name: F.when(in_range, F.col(name))
                for name, in_range in range_filters.items()
            }
        )
        values_df = _bin_values(candidates_df, list(range_filters), by)
        has_large_bins = max(r.rows for r in ranges) >= 2 * get_min_slice_rows(
            df.sparkSession
        )
        ranked_df = ranked_df.unionByName(
            _rank_values_in_bins(
                values_df, multi_value_bins_df, series_keys, has_large_bins
            )
        )
    return ranked_df.groupBy(*series_keys).agg(*_build_quantile_aggregates(quantiles))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, Decimal],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass, as doubles within 0.07% of the true rank.

    Merging a group's sketches from all input partitions in one task would be too slow. They are
    merged per salt instead, and each result becomes an even quantile grid weighted by row count.
    """
    midpoints = ", ".join(
        f"{(point + 0.5) / _GRID_POINTS}D" for point in range(_GRID_POINTS)
    )

    def build_sketch(column: str) -> Column:
        value = F.col(column).cast("double")
        grid = F.percentile_approx(
            value, F.expr(f"array({midpoints})"), _SKETCH_ACCURACY
        )
        return F.struct(F.count(column).alias("rows"), grid.alias("grid")).alias(column)

    def weighted_percentile(probability: Decimal) -> Column:
        return F.percentile("value", float(probability), frequency=F.col("rows"))

    return (
        df.withColumn("salt", F.spark_partition_id() % _SKETCHES_PER_GROUP)
        .groupBy(*by, "salt")
        .agg(*map(build_sketch, columns))
        .unpivot(list(by), list(columns), "column_name", "part")
        .select(*by, "column_name", "part.rows", F.explode("part.grid").alias("value"))
        .groupBy(*by, "column_name")
        .agg(
            *[
                weighted_percentile(probability).alias(name)
                for name, probability in quantiles.items()
            ]
        )
    )


def _rank_values_in_bins(
    values_df: DataFrame,
    bins_df: DataFrame,
    series_keys: Sequence[str],
    has_large_bins: bool,
) -> DataFrame:
    """Rank the distinct values of the given bins within their full series."""
    bin_keys = [*series_keys, "bin"]
    if is_broadcastable(bins_df):
        bins_df = F.broadcast(bins_df)
        values_df = values_df.join(bins_df, bin_keys, "left_semi")
    counts_df = values_df.groupBy(*bin_keys, "value").agg(row_count().alias("rows"))
    counts_df = counts_df.join(bins_df.drop("rows"), bin_keys)
    if has_large_bins:
        counts_df = materialize(counts_df, "quantile-values")
        counts_df = add_running_totals(
            counts_df, bin_keys, ["value"], rows=F.col("rows")
        )
    else:
        bin_window = Window.partitionBy(*bin_keys).orderBy("value")
        counts_df = counts_df.withColumn("running_rows", F.sum("rows").over(bin_window))
    rows_below = F.col("below") + F.col("running_rows") - F.col("rows")
    return counts_df.withColumn("below", rows_below).select(
        *series_keys, "value", *_RANK_COLUMNS
    )


def _bin_values(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    value = F.col("value").cast("double")
    log_scaled = F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT
    return unpivot_columns(df, columns, by).withColumn("bin", F.floor(log_scaled))


def _rank_bins(histogram_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add the row count of the series (``size``) and of all lower bins (``below``) to each bin."""
    window = Window.partitionBy(*series_keys)
    rows_below = F.sum("rows").over(window.orderBy("bin")) - F.col("rows")
    return histogram_df.withColumns(
        {"below": rows_below, "size": F.sum("rows").over(window)}
    )


def _build_quantile_aggregates(quantiles: Mapping[str, Decimal]) -> list[Column]:
    """Build aggregates that interpolate the quantiles from a ranked histogram of ``value``."""
    aggregates = []
    for name, probability in quantiles.items():
        position = _quantile_position(probability)
        lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
        upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
        aggregates.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return aggregates


def _quantile_position(probability: Decimal) -> Column:
    """Return the quantile's zero-based position in the sorted values."""
    return (F.col("size") - 1) * F.lit(probability)


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("rows"))
