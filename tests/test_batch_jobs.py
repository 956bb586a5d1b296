"""Tests for batch job outputs, validation and recovery after an interruption."""

import csv
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fulfil.jobs import bi_export, cleaning, refresh, reports
from fulfil.jobs.query_library import unpivot_metrics
from fulfil.jobs.run_log import RunLog
from fulfil.operators import delivery, freight, revenue, seasonality
from fulfil.operators.enrichment import date_dimension
from fulfil.operators.quality import QualityError
from fulfil.operators.warehouses import warehouse_performance
from fulfil.plans.loads import load_star_schema, star_query_reports
from fulfil.plans.sales import monthly_trends
from fulfil.primitives.grouping import summarize
from fulfil.sources.files import read_csv, read_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import FACT_ORDERS, ORDERS, REQUIRED_ORDER_COLUMNS
from fulfil.sources.snapshots import Snapshots
from fulfil.sources.storage import Location
from tests.builders import make_df, read_input_rows, order, write_inputs
from tests.comparison import assert_same_rows

DERIVED_COLUMNS = set(FACT_ORDERS.names) - set(ORDERS.names)


def read_csv_rows(folder: Location) -> list[dict]:
    files = [Path(urlparse(file.uri).path) for file in folder.glob("*.csv")]
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


def read_stage_log(out: Location) -> dict[str, dict]:
    """Return the latest log entry for each stage of the first run."""
    entries = sorted(Path(out.path).glob("run_log/run-000001-*/*/*.json"))
    return {entry.parent.name: json.loads(entry.read_text()) for entry in entries}


def current(out: Location, name: str) -> Location:
    return Snapshots(out / name).current()


def stop(*_):
    raise InterruptedError("power cut")


def track_rows_read(df):
    """Return the instrumented DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_run_resumes_only_if_incomplete_with_same_fingerprint(out):
    def simulate_interrupted_run(fingerprint):
        log = RunLog(out, fingerprint)
        with pytest.raises(InterruptedError):
            log.stage("only", stop)
        return log

    first_run = simulate_interrupted_run("same")
    assert simulate_interrupted_run("same").folder.name == first_run.folder.name
    first_run.complete()
    assert simulate_interrupted_run("same").folder.name == "run-000002-same"
    assert simulate_interrupted_run("other").folder.name == "run-000003-other"


def test_refresh_rejects_overlapping_input_and_output_paths(spark, awkward_dir):
    with pytest.raises(ValueError, match="overlap"):
        refresh.full_refresh(Inputs(spark, awkward_dir), Location(spark, awkward_dir))


@pytest.mark.parametrize(
    "days",
    [
        [],
        [None],
        [date(2024, 2, 29)] * 2,
        [date(1970, 11, 30), None, date(1969, 12, 31)],
    ],
    ids=["no rows", "no dates", "repeated row", "around 1970"],
)
def test_exported_date_dimension_matches_orders(spark, tmp_path, out, days):
    rows = [order(order_id="same", order_date=day, carrier=None) for day in days]
    orders = Inputs(spark, write_inputs(tmp_path / "in", raw_orders=rows)).orders
    exported = bi_export.export({"fact_orders": orders}, out)
    assert_same_rows(exported["dim_date"].rows, date_dimension(orders))


def test_rerun_replaces_previous_report(spark, tmp_path, out):
    for price in (10, 20):
        data_dir = write_inputs(
            tmp_path / str(price), raw_orders=[order(selling_price=price)]
        )
        monthly_trends(spark, data_dir, out.path)
    assert [
        row["total_revenue"] for row in read_csv_rows(current(out, "monthly_trends"))
    ] == ["20.00"]


def test_fingerprint_detects_shifted_nulls_and_different_duplicate_rows(spark):
    def compute_fingerprint(*rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(*bi_export.fingerprint(df)).first()

    x, y = ("x", None), (None, "x")
    assert compute_fingerprint(x, y) == compute_fingerprint(y, x)
    assert compute_fingerprint(x) != compute_fingerprint(y)
    assert compute_fingerprint(x) != compute_fingerprint(("x", ""))
    assert compute_fingerprint(x, x) != compute_fingerprint(y, y)


def test_cleaning_scans_raw_orders_at_most_five_times(spark, sample_dir, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    orders = Inputs(spark, sample_dir).orders
    cleaning.clean_orders(orders.mapInArrow(count_rows, orders.schema), out)
    assert orders.count() < rows_read.value <= 5 * orders.count()


@pytest.mark.parametrize("kind", ["nulls and repeated ids", "nothing known", "no rows"])
def test_reports_from_shared_aggregates_match_direct_computation(
    spark, awkward_dir, out, kind
):
    edge_rows = read_input_rows(awkward_dir, "raw_orders")
    blank_order = order(
        **dict.fromkeys(set(ORDERS.names) - set(REQUIRED_ORDER_COLUMNS))
    )
    rows_by_kind = {
        "nulls and repeated ids": [
            *edge_rows,
            *edge_rows[:200],
            order(warehouse_id=None),
        ],
        "nothing known": [blank_order, blank_order | {"order_status": "Delivered"}],
        "no rows": [],
    }
    orders = make_df(spark, rows_by_kind[kind])
    warehouses = Inputs(spark, awkward_dir).warehouses
    expected = {
        "delivery_performance": delivery.delivery_performance(orders),
        "logistics_cost_summary": freight.logistics_cost_summary(orders),
        "warehouse_performance": warehouse_performance(orders, warehouses),
        "most_delayed": delivery.most_delayed(orders),
        "monthly_trends": revenue.monthly_trends(orders),
        "regional_trends": revenue.regional_trends(orders),
        "weekly_decomposition": seasonality.weekly_decomposition(orders, ()),
        "demand_outlook": seasonality.network_outlook(orders),
    }
    reports.logistics_reports(orders, warehouses, out)
    reports.forecast_reports(orders, out)
    for name, report in expected.items():
        assert_same_rows(read_csv(out / name, report.schema), report)


def test_reports_are_not_published_when_aggregates_drop_orders(
    spark, awkward_dir, out, monkeypatch
):
    def summarize_subset(orders, *grouping):
        return summarize(orders.filter("warehouse_id != 'W1'"), *grouping)

    monkeypatch.setattr(reports, "summarize", summarize_subset)
    with pytest.raises(QualityError):
        refresh.full_refresh(Inputs(spark, awkward_dir), out)
    for stage, metric in (
        ("logistics", "reported deliveries"),
        ("forecasting", "monthly orders"),
    ):
        assert read_stage_log(out)[stage]["error"].startswith(metric)
        assert Snapshots(out / stage).latest() is None


def test_delimiters_in_row_key_are_escaped(spark):
    metrics_df = spark.createDataFrame(
        [("a|b", "c\\", 1)], "region string, carrier string, n int"
    )
    (row,) = unpivot_metrics({"late_rate_by_region_carrier": metrics_df}).collect()
    assert row.row_key == r"a\|b|c\\"
