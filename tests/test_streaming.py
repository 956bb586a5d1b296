"""Test streaming jobs with small micro-batches, late-arriving files, restarts and replays."""

import os
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fulfil.plans import change_feed
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import ORDER_UPDATES, PRODUCTS, SUPPLIERS
from fulfil.sources.storage import Location
from fulfil.streaming import layers
from fulfil.streaming.feed import read_feed
from fulfil.streaming.hourly_activity import HourlyActivity
from fulfil.streaming.ingest import OrderIngest
from fulfil.streaming.layers import TOMBSTONE, UpsertTable, LayeredTables
from fulfil.streaming.reorder_alerts import ReorderAlerts
from fulfil.streaming.sla_breaches import SlaBreaches
from fulfil.streaming.warehouse_kpis import WarehouseKpis
from tests.builders import (
    make_df,
    read_input_rows,
    make_product,
    make_supplier,
    table,
    update,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    OrderIngest: change_feed.STREAM_ORDER_INGEST_SQL,
    WarehouseKpis: change_feed.STREAM_WAREHOUSE_KPIS_SQL,
    HourlyActivity: change_feed.STREAM_HOURLY_ACTIVITY_SQL,
    ReorderAlerts: change_feed.STREAM_REORDER_ALERTS_SQL,
    SlaBreaches: change_feed.STREAM_SLA_BREACHES_SQL,
}


class FeedDirectory:
    """Source directory for change feed files, read one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder, self.numbers = folder, count()
        self.location = Location(spark, str(folder))

    def deliver(self, *updates: dict):
        pq.write_table(
            table(updates, ORDER_UPDATES), self.folder / f"{next(self.numbers)}.parquet"
        )
        return read_feed(self.location, files_per_batch=1)


@pytest.fixture
def inbox(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2})
    return FeedDirectory(spark, tmp_path / "inbox")


def make_job(job_type, output_dir, data_dir):
    inputs = Inputs(output_dir.spark, data_dir)
    master_data = (
        (inputs.products, inputs.suppliers) if job_type is ReorderAlerts else ()
    )
    return job_type(output_dir, *master_data)


@pytest.mark.parametrize("job_type", REFERENCE_SQL)
def test_result_is_independent_of_batching_and_restarts(
    inbox, out, awkward_dir, job_type
):
    updates = read_input_rows(awkward_dir, "order_updates")
    inbox.deliver(*updates[250:])
    make_job(job_type, out, awkward_dir).catch_up(inbox.deliver(*updates[:120]))
    result = make_job(job_type, out, awkward_dir).catch_up(
        inbox.deliver(*updates[100:260])
    )
    assert_same_rows(result, run_sql(REFERENCE_SQL[job_type], awkward_dir))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize("job_type", [WarehouseKpis, HourlyActivity])
def test_batch_replay_after_crash_is_idempotent(
    inbox, out, awkward_dir, job_type, published
):
    updates = read_input_rows(awkward_dir, "order_updates")
    job_type(out).catch_up(inbox.deliver(*updates[:200]))
    feed = inbox.deliver(*updates[200:])
    original_touch = Location.touch

    def crash_on_commit(marker):
        is_table_commit = marker.parent.parent.name == "versions"
        if published or not is_table_commit:
            original_touch(marker)
        if is_table_commit:
            raise InterruptedError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "touch", crash_on_commit)
        job_type(out).catch_up(feed)
    job = job_type(out)
    assert_same_rows(job.catch_up(feed), run_sql(REFERENCE_SQL[job_type], awkward_dir))
    if job_type is HourlyActivity:
        overdue_count = sum(row.overdue_updates for row in job.result().collect())
        assert job.overdue_updates().count() == overdue_count


def test_running_stream_reads_new_files_and_uses_rocksdb_state_store(spark, inbox, out):
    job = OrderIngest(out)
    first_update = update(1, hour=1)
    query = job.start(inbox.deliver(*[first_update] * 500), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver(first_update, update(2, hour=2))
        query.processAllAvailable()
        metrics = query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        query.stop()
    assert sorted(row.update_id for row in job.result().collect()) == [1, 2]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_file_with_old_modification_time_is_not_skipped(inbox, out):
    job = OrderIngest(out)
    job.catch_up(inbox.deliver(update(1, hour=1)))
    feed = inbox.deliver(update(2, hour=2))
    os.utime(inbox.folder / "1.parquet", (10**9, 10**9))
    assert job.catch_up(feed).count() == 2


def test_overdue_updates_are_deduplicated_and_quarantined_intact(spark, inbox, out):
    job = HourlyActivity(out)
    overdue_update = update(2, hour=0.5, delay_hours=48.001)
    inbox.deliver(update(1, hour=0, delay_hours=48), overdue_update)
    counts = job.catch_up(inbox.deliver(overdue_update))
    assert counts.select("updates", "orders", "overdue_updates").collect() == [
        (1, 1, 1)
    ]
    assert_same_rows(
        job.overdue_updates(), make_df(spark, [overdue_update], ORDER_UPDATES)
    )


def test_reassigned_order_is_retracted_from_previous_warehouse(inbox, out):
    inbox.deliver(update(1, hour=1, order_id="A", order_status="In Transit"))
    inbox.deliver(update(3, hour=3, order_id="A", warehouse_id="W2"))
    feed = inbox.deliver(update(2, hour=2, order_id="A", order_status="Cancelled"))
    assert WarehouseKpis(out).catch_up(feed).collect() == [("W2", 1, 1, 0, 0, 0, 100)]


def test_only_newer_inventory_reading_clears_alert(spark, inbox, out):
    master_data = make_df(spark, [make_product()], PRODUCTS), make_df(
        spark, [make_supplier()], SUPPLIERS
    )
    job = ReorderAlerts(out, *master_data)

    def get_alerts_after(day, level):
        reading = update(
            day, hour=0, order_date=date(2026, 1, day), inventory_level=level
        )
        return (
            job.catch_up(inbox.deliver(reading))
            .select("update_id", "reorder_point")
            .collect()
        )

    assert get_alerts_after(day=5, level=5.9) == [(5, 6)]
    assert get_alerts_after(day=4, level=80) == [(5, 6)]
    assert get_alerts_after(day=6, level=6) == []


def test_order_without_updates_breaches_sla_and_late_update_retracts_breach(inbox, out):
    def get_breaches_after(event):
        return [
            row.order_id
            for row in SlaBreaches(out).catch_up(inbox.deliver(event)).collect()
        ]

    air_order = {
        "order_id": "A",
        "order_date": date(2026, 1, 1),
        "transportation_mode": "Air",
    }
    inbox.deliver(update(1, hour=1, order_status="In Transit", **air_order))
    assert get_breaches_after(update(2, hour=95.9)) == []
    assert get_breaches_after(update(3, hour=96)) == ["A"]
    assert get_breaches_after(update(4, hour=70, **air_order)) == []


def test_master_data_change_recomputes_alerts_without_new_updates(spark, inbox, out):
    feed = inbox.deliver(update(1, hour=0, inventory_level=20))

    def get_reorder_points(lead_days):
        suppliers = make_df(
            spark, [make_supplier(avg_lead_time_days=lead_days)], SUPPLIERS
        )
        job = ReorderAlerts(out, make_df(spark, [make_product()], PRODUCTS), suppliers)
        return [row.reorder_point for row in job.catch_up(feed).collect()]

    assert [get_reorder_points(days) for days in (4, 25, 4)] == [[], [30], []]


@pytest.mark.parametrize("job_type", REFERENCE_SQL)
def test_single_row_batch_after_large_history_is_written_incrementally(
    inbox, out, awkward_dir, job_type
):
    def make_event(i):
        overrides = {"order_status": "In Transit", "inventory_level": 0}
        return update(i, hour=i, warehouse_id=f"W{i}", **overrides)

    job = make_job(job_type, out, awkward_dir)
    assert job.catch_up(inbox.deliver(*map(make_event, range(3000)))).count() == 3000
    existing_files = set(Path(out.path).rglob("*.parquet"))
    assert job.catch_up(inbox.deliver(make_event(3000))).count() == 3001
    new_files = set(Path(out.path).rglob("*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 2


def test_compaction_merges_layers_and_removes_superseded_ones(spark, out, monkeypatch):
    monkeypatch.setattr(layers, "_VERSIONS_FOR_READERS", 1)
    tables, expected = LayeredTables(out, {"levels": UpsertTable(("key",))}), {}
    for i in range(12):
        key, is_deleted = i % 7, i % 5 == 4
        change_df = spark.sql(
            f"SELECT {key} AS key, {i} AS value, {is_deleted} AS {TOMBSTONE}"
        )
        tables.add({"levels": change_df})
        expected = {k: value for k, value in expected.items() if k != key}
        expected |= {} if is_deleted else {key: i}
    assert dict(tables.read("levels").collect()) == expected
    assert len((out / "layers").glob("*")) <= 3
    assert len((out / "versions").glob("*")) == 1
