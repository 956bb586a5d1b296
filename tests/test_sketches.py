"""Test sketch-based approximations against exact results."""

import math
from collections import defaultdict

import pytest

from fulfil.plans.audits import approx_distinct_counts, approx_outlier_fences
from fulfil.policy import OUTLIER_COLUMNS
from fulfil.primitives.quantiles import QUARTILES, approx_quantiles
from tests.builders import read_input_rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_input_rows(data_dir, "raw_orders")


def null_to_unknown(text):
    return "Unknown" if text is None else text


def test_approx_quartiles_are_within_rank_error_bound(spark, data):
    data_dir, orders = data
    groups = defaultdict(list)
    for row in orders:
        for column in OUTLIER_COLUMNS:
            if row[column] is not None:
                groups[null_to_unknown(row["category"]), column].append(row[column])

    report = approx_outlier_fences(spark, data_dir).collect()
    assert sorted(row[:2] for row in report) == sorted(groups)
    for row in report:
        values = sorted(groups[row[:2]])
        value_count = len(values)
        for estimate, probability in ((row.q1, 0.25), (row.q3, 0.75)):
            min_rank = max(math.floor((probability - 0.001) * value_count - 1), 1)
            max_rank = min(
                math.ceil((probability + 0.001) * value_count + 1), value_count
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        assert (
            row.upper_fence - row.q3
            == row.q1 - row.lower_fence
            == (row.q3 - row.q1) * 3 / 2
        )
        assert row.value_count == value_count
        assert row.outliers == sum(
            not row.lower_fence <= v <= row.upper_fence for v in values
        )


def test_approx_quantiles_weight_uneven_partitions_by_row_count(spark):
    df = spark.range(0, 900, numPartitions=9).union(
        spark.range(900, 100_000, numPartitions=2)
    )
    quartiles = approx_quantiles(df, ["id"], QUARTILES).first()
    assert (quartiles.q1, quartiles.q3) == pytest.approx((25_000, 75_000), abs=70)


def test_approx_distinct_counts_are_within_four_percent(spark, data):
    data_dir, orders = data
    groups = defaultdict(list)
    for row in orders:
        month = f"{row['order_date']:%Y-%m}"
        region = null_to_unknown(row["region"])
        for key in enumerate(
            [(month, region), (month, "ALL"), ("ALL", region), ("ALL", "ALL")]
        ):
            groups[key].append(row)

    report = approx_distinct_counts(spark, data_dir).collect()
    assert len(report) == len(groups)
    for row in report:
        records = groups[row.pooled, (row.order_month, row.region)]
        assert row.row_count == len(records)
        for entity in ("order", "customer", "product"):
            exact_count = len({record[f"{entity}_id"] for record in records} - {None})
            assert row[f"distinct_{entity}s"] == pytest.approx(
                exact_count, rel=0.04, abs=1
            )
