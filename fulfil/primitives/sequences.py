"""Row numbers, running totals and consecutive runs over groups of any size.

Each operator applies a window per slice of the sort order, then adjusts each slice using a summary
of the preceding slices. Sort columns must uniquely identify a row within its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fulfil.functions.aggregates import row_count
from fulfil.functions.numeric import coalesce_zero
from fulfil.primitives.slices import SLICE, Slicing
from fulfil.sources.files import materialize


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` within each group.

    Keys and values must not be null.
    """
    slicing = Slicing.of(df, keys, order_by)
    group_window = Window.partitionBy(*keys)

    def build_sums(
        prefix: str, window: WindowSpec, columns: Mapping[str, Column]
    ) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": F.sum(value).over(window)
            for name, value in columns.items()
        }

    if not slicing.cuts:
        running_totals = build_sums(
            "running", _cumulative_window(group_window.orderBy(*order_by)), values
        )
        return df.withColumns(
            running_totals | build_sums("total", group_window, values)
        )

    sliced_df = slicing.numbered(df)
    subtotals = {name: F.col(name) for name in values}
    running_totals = build_sums(
        "running",
        _cumulative_window(Window.partitionBy(*keys, SLICE).orderBy(*order_by)),
        values,
    )
    totals = build_sums("total", group_window, subtotals)
    summaries_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            totals
            | build_sums(
                "earlier", _preceding_window(group_window.orderBy(SLICE)), subtotals
            )
        )
        .drop(*values)
    )
    adjusted_totals = {
        f"running_{n}": F.col(f"running_{n}") + coalesce_zero(f"earlier_{n}")
        for n in values
    }
    return (
        sliced_df.withColumns(running_totals)
        .join(summaries_df, [*keys, SLICE])
        .withColumns(adjusted_totals)
        .select(*df.columns, *running_totals, *totals)
    )


def add_sequence_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a gapless ``sequence_no`` from 1 and the ``previous`` row's sort columns as a struct."""
    slicing = Slicing.of(df, (), order_by)
    sort_key = F.struct(*order_by)
    sliced_df = slicing.numbered(df)
    slice_window = Window.partitionBy(SLICE).orderBy(*order_by)
    numbered_df = sliced_df.withColumns(
        {
            "sequence_no": F.row_number().over(slice_window).cast("bigint"),
            "previous": F.lag(sort_key).over(slice_window),
        }
    )
    if not slicing.cuts:
        return numbered_df.drop(SLICE)

    cross_slice_window = Window.orderBy(SLICE)
    summaries_df = sliced_df.groupBy(SLICE).agg(
        coalesce_zero(
            F.sum(row_count()).over(_preceding_window(cross_slice_window))
        ).alias("rows_before"),
        F.lag(F.max(sort_key)).over(cross_slice_window).alias("row_before"),
    )
    return numbered_df.join(summaries_df, SLICE).select(
        *df.columns,
        (F.col("rows_before") + F.col("sequence_no")).alias("sequence_no"),
        F.coalesce("previous", "row_before").alias("previous"),
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state: str,
    sums: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``state`` (gaps and islands).

    Columns: the keys, ``run_no`` from 1, the state, ``rows``, the ``sums``, and the sort columns
    of the run's first row (``start``) and of the row after the run (``next_start``) as structs.
    The state must not be null. With ``distinct``, rows are deduplicated first.
    """
    slicing = Slicing.of(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    sort_key = F.struct(*order_by)
    running_totals = {
        name: coalesce_zero(F.sum(name).over(_cumulative_window(slice_window)))
        for name in sums
    }
    running_totals["rows"] = F.row_number().over(slice_window).cast("bigint")
    boundary_cols = {
        "_first": F.first(sort_key).over(_cumulative_window(slice_window)),
        "_next_state": F.lead(state).over(slice_window),
        "next_start": F.lead(sort_key).over(slice_window),
    }
    # Keep each run's last row. The run's totals are its running totals minus the previous run's.
    runs_df = (
        slicing.numbered(df.distinct() if distinct else df)
        .withColumns(running_totals | boundary_cols)
        .filter(~F.col(state).eqNullSafe(F.col("_next_state")))
        .select(
            *keys,
            SLICE,
            F.row_number().over(slice_window).cast("bigint").alias("run_no"),
            state,
            F.coalesce(F.lag("next_start").over(slice_window), "_first").alias("start"),
            *[
                (F.col(name) - coalesce_zero(F.lag(name).over(slice_window))).alias(
                    name
                )
                for name in running_totals
            ],
            "next_start",
        )
    )
    if not slicing.cuts:
        return runs_df.drop(SLICE)
    return _merge_runs_across_slices(
        materialize(runs_df, "runs"), keys, state, list(running_totals)
    )


def _merge_runs_across_slices(
    runs_df: DataFrame, keys: Sequence[str], state: str, sums: Sequence[str]
) -> DataFrame:
    """Renumber runs across a group's slices, merging runs that cross a slice boundary."""
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    continues_run = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(cross_slice_window))
        .cast("int")
    )
    cumulative_runs = F.sum(F.col("runs") - continues_run).over(
        _cumulative_window(cross_slice_window)
    )
    summaries_df = (
        runs_df.groupBy(*keys, SLICE)
        .agg(
            row_count().alias("runs"),
            F.min("start").alias("slice_start"),
            F.min_by(state, "run_no").alias("first_state"),
            F.max_by(state, "run_no").alias("last_state"),
        )
        .select(
            *keys,
            SLICE,
            (cumulative_runs - F.col("runs")).alias("shift"),
            F.lead("slice_start").over(cross_slice_window).alias("next_slice_start"),
        )
    )
    return (
        runs_df.join(summaries_df, [*keys, SLICE])
        .groupBy(*keys, (F.col("run_no") + F.col("shift")).alias("run_no"), state)
        .agg(
            F.min("start").alias("start"),
            *[F.sum(name).alias(name) for name in sums],
            F.max_by(F.coalesce("next_start", "next_slice_start"), SLICE).alias(
                "next_start"
            ),
        )
    )
