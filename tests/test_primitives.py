"""Test skew-tolerant primitives against the standard windows, joins and sorts they replace."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.quantiles import exact_quantiles
from fulfil.primitives.sequences import (
    find_consecutive_runs,
    add_sequence_numbers,
    add_running_totals,
)
from fulfil.primitives.slices import MIN_ROWS_SETTING, MAX_SLICES, SLICE, Slicing
from tests.comparison import assert_same_rows, get_query_plan

NUM_ROWS = 6000

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and most of those share one day."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=3).select(
        F.sha1(row_id.cast("string")).alias("order_id"),
        F.when(row_id % 2 == 0, "hot")
        .otherwise((row_id % 301).cast("string"))
        .alias("key"),
        F.when(row_id % 10 < 8, 5).otherwise(row_id % 17).alias("day"),
        (row_id * 7919 % 101 - 30).alias("amount"),
    )


def test_slicing_splits_only_hot_groups_into_even_slices(skewed):
    slicing = Slicing.of(skewed, ["key"], ["day", "order_id"])
    slice_counts = slicing.numbered(skewed).groupBy("key", SLICE).count().collect()
    assert list(slicing.cuts_per_group()) == [("hot",)]
    assert max(row["count"] for row in slice_counts) < NUM_ROWS / 15
    assert len([row for row in slice_counts if row.key != "hot"]) == 301
    assert slicing.split_rows(skewed).count() == NUM_ROWS / 2


def test_planning_and_slice_numbering_work_at_max_slices(spark):
    boundaries = tuple({"id": 2 * i} for i in range(1, MAX_SLICES))
    slicing = Slicing(StructType.fromDDL("id bigint"), (), boundaries)
    sliced_df = slicing.numbered(spark.range(2 * MAX_SLICES))
    joined_df = sliced_df.join(sliced_df.groupBy(SLICE).count(), SLICE)
    assert (
        joined_df.filter(F.col(SLICE) * 2 + F.col("count") > F.col("id")).count()
        == 2 * MAX_SLICES
    )
    assert joined_df.agg(F.max("count")).first()[0] == 2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_sums(skewed, keys):
    window = Window.partitionBy(*keys)
    expected = skewed.withColumns(
        {
            "running_x": F.sum("amount").over(window.orderBy("day", "order_id")),
            "total_x": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        add_running_totals(skewed, keys, ["day", "order_id"], x=F.col("amount")),
        expected,
    )


def test_sequence_numbers_do_not_depend_on_partitioning(skewed):
    sort_cols = ["key", "day", "order_id"]
    global_window = Window.orderBy(*sort_cols)
    expected = skewed.select(
        "order_id",
        F.row_number().over(global_window).cast("bigint").alias("sequence_no"),
        F.lag("order_id").over(global_window).alias("before"),
    )
    for df in (skewed.coalesce(1), skewed.repartition(11, "amount")):
        actual = add_sequence_numbers(df, sort_cols).withColumn(
            "before", F.col("previous.order_id")
        )
        assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("state", ["amount > 0", "amount > 69", "day = 5"])
def test_consecutive_runs_match_with_and_without_slicing(skewed, configure, state):
    def compute_runs():
        state_df = skewed.withColumn("state", F.expr(state))
        runs_df = find_consecutive_runs(
            state_df, ["key"], ["day", "order_id"], "state", sums=["amount"]
        )
        bounds = [F.to_json(bound).alias(bound) for bound in ("start", "next_start")]
        return runs_df.select(
            "key", "run_no", "state", "rows", "amount", *bounds
        ).toArrow()

    sliced_runs = compute_runs()
    configure({MIN_ROWS_SETTING: NUM_ROWS})
    assert_same_rows(sliced_runs, compute_runs())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_table_is_salted_instead_of_broadcast(skewed, configure, how):
    configure({"spark.sql.adaptive.enabled": False})
    fact_df = skewed.withColumn("key", F.when(F.col("amount") > 0, F.col("key")))
    lookup_df = (
        skewed.select("key")
        .filter("key <> '7'")
        .distinct()
        .withColumn("size", F.length("key"))
    )
    joined_df = join_lookup_tables(fact_df, {"key": lookup_df}, how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    partition_key_counts = joined_df.groupBy(F.spark_partition_id(), "key").count()
    assert partition_key_counts.agg(F.max("count")).first()[0] < NUM_ROWS / 6


def test_join_handles_null_as_only_hot_key(skewed):
    fact_df = skewed.withColumn("key", F.nullif("key", F.lit("hot")))
    lookup_df = skewed.select("key").distinct().withColumn("size", F.length("key"))
    assert_same_rows(
        join_lookup_tables(fact_df, {"key": lookup_df}),
        fact_df.join(lookup_df, "key", "left"),
    )


def test_small_lookup_table_is_broadcast(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    lookup_df = spark.range(9).select(F.col("id").cast("string").alias("key"))
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup_tables(skewed, {"key": lookup_df})
    )


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(5)
    cents = {
        "single": [7],
        "pair": [-1, 2],
        "constant": [300] * 40,
        "mostly zero": [0] * 70 + [rng.randrange(10**6) for _ in range(30)],
        "one bin": [10**13 + rng.randrange(999) for _ in range(201)],
        "wide": [
            rng.choice((-1, 1)) * int(10 ** rng.uniform(0, 13)) for _ in range(500)
        ],
    }
    values = {
        name: sorted(Decimal(c) / 100 for c in group) for name, group in cents.items()
    }
    rows = [(name, value) for name in values for value in [*values[name], None]] + [
        ("none", None)
    ]
    quantiles = {f"p{p}": Decimal(p) / 100 for p in (0, 25, 50, 99, 100)}
    df = spark.createDataFrame(rows, "name string, x decimal(14,2)")
    actual = {
        row.name: row
        for row in exact_quantiles(df, ["x"], quantiles, ["name"]).collect()
    }

    assert actual.keys() == values.keys()
    for name, sorted_values in values.items():
        for quantile_col, probability in quantiles.items():
            index, fraction = divmod((len(sorted_values) - 1) * probability, 1)
            lower = sorted_values[int(index)]
            upper = sorted_values[int(index) + (fraction > 0)]
            assert actual[name][quantile_col] == lower + (upper - lower) * fraction


def test_high_cardinality_bin_is_ranked_in_slices(spark):
    price = (F.lit(Decimal("10000000.00")) + F.col("id") * Decimal("0.01")).cast(
        "decimal(14,2)"
    )
    prices_df = spark.range(1_000_000).select(price.alias("price"))
    median_df = exact_quantiles(prices_df, ["price"], {"median": Decimal("0.5")})
    running_count_lines = [
        line
        for line in get_query_plan(median_df).splitlines()
        if "AS running_rows" in line
    ]
    window_lines = [
        line for line in running_count_lines if "windowspecdefinition" in line
    ]
    assert window_lines and all(SLICE in line for line in window_lines)
    assert median_df.first().median == Decimal("10004999.995")
