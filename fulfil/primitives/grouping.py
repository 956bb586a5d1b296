"""Aggregation over multiple grouping sets in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.orders import label
from fulfil.sources.files import materialize

GroupingSets = Sequence[Sequence[str]]


def rollup(*columns: str) -> GroupingSets:
    return [columns[:depth] for depth in range(len(columns), -1, -1)]


def cube(*columns: str) -> GroupingSets:
    return [
        subset
        for size in range(len(columns), -1, -1)
        for subset in combinations(columns, size)
    ]


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Materialize additive ``measures`` by ``keys`` for reports that filter and group only on those keys."""
    summary_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return materialize(summary_df, "summary")


def build_rollup_aggregates(
    summary_df: DataFrame, measure_names: Iterable[str]
) -> dict[str, Column]:
    """Build expressions that roll up a summary's measures to a coarser grain, preserving data types."""
    return {
        name: total(name).cast(summary_df.schema[name].dataType)
        for name in measure_names
    }


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: GroupingSets,
    measures: Mapping[str, Column],
    always_total: bool = False,
) -> DataFrame:
    """Aggregate additive ``measures`` (sums and counts) for each grouping set.

    Grouping sets replicate every input row once per set, so the input is pre-aggregated to the
    finest grain. A rolled-up column is null and sets its bit in the grouping ID ``pooled``, where
    the first column is the most significant bit. With ``always_total``, the grand total is returned
    even for empty input.
    """
    columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )
    aggregates = [
        row_count().alias("_rows"),
        *[expr.alias(name) for name, expr in measures.items()],
    ]
    pre_agg_df = df.groupBy(*columns).agg(*aggregates)
    if always_total:
        empty_total_df = df.filter(F.lit(False)).agg(*aggregates)
        pre_agg_df = pre_agg_df.unionByName(empty_total_df, allowMissingColumns=True)
    return (
        pre_agg_df.groupingSets(grouping_sets, *columns)
        .agg(
            F.grouping_id().cast("int").alias("pooled"),
            *[
                F.sum(name).cast(pre_agg_df.schema[name].dataType).alias(name)
                for name in ("_rows", *measures)
            ],
        )
        .filter((F.col("_rows") > 0) | (F.bit_count("pooled") == len(columns)))
        .drop("_rows")
    )


def pooled_label(column: str) -> Column:
    """Label a string column from ``aggregate_grouping_sets`` as 'ALL' where it is rolled up."""
    return F.coalesce(column, F.lit(policy.ROLLUP_LABEL)).alias(column)


def is_total() -> Column:
    return (F.col("pooled") > 0).alias("is_total")


def aggregate_by_dimension(
    df: DataFrame,
    dimensions: Mapping[str, str],
    measures: Mapping[str, Column],
    overall: str | None = None,
) -> DataFrame:
    """Aggregate by each dimension separately, in long format keyed by ``dimension`` and ``value``.

    ``dimensions`` maps display names to string columns. If ``overall`` is set, a grand total row
    is added under that name.
    """
    columns = list(dimensions.values())
    grouping_sets = [[column] for column in columns] + ([[]] if overall else [])
    labelled_df = df.withColumns({column: label(column) for column in columns})
    dimension_labels = [
        F.when(F.col(column).isNotNull(), name) for name, column in dimensions.items()
    ]
    return aggregate_grouping_sets(
        labelled_df, grouping_sets, measures, always_total=bool(overall)
    ).select(
        F.coalesce(*dimension_labels, F.lit(overall)).alias("dimension"),
        F.coalesce(*columns, F.lit(policy.ROLLUP_LABEL)).alias("value"),
        *measures,
    )
