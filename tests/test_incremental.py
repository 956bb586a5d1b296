"""Tests that applying the change feed incrementally matches applying it in a single batch."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fulfil.jobs import incremental
from fulfil.jobs.order_store import OrderStore
from fulfil.plans import change_feed
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import ORDER_UPDATES
from tests.builders import make_df, order, update
from tests.comparison import assert_same_rows, get_query_plan, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.upsert_orders, change_feed.UPSERT_ORDER_UPDATES_SQL),
        (incremental.refresh_monthly_trends, change_feed.REFRESH_MONTHLY_TRENDS_SQL),
    ],
    ids=["orders", "monthly trends"],
)
def test_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, out, job, statement
):
    inputs = Inputs(spark, awkward_dir)
    for batch_id in (2, 0, 1, 2):
        batch = inputs.updates.filter(F.pmod(F.hash("update_id"), 3) == batch_id)
        result = job(inputs.orders, batch, out)
    assert_same_rows(result, run_sql(statement, awkward_dir))


def test_intermediate_month_is_dropped_when_order_date_changes_again(spark, out):
    orders = make_df(spark, [order(order_id="A")])
    for seq, day in enumerate([date(2024, 9, 1), date(2024, 4, 1)]):
        batch = make_df(
            spark, [update(seq, seq, order_id="A", order_date=day)], ORDER_UPDATES
        )
        report = incremental.refresh_monthly_trends(orders, batch, out)
    assert sorted(
        report.select("month_start", "total_orders", "orders_change").collect()
    ) == [
        (date(2024, 3, 1), 0, -1),
        (date(2024, 4, 1), 1, 1),
    ]


def test_interrupted_merge_is_not_committed_and_compaction_preserves_data(spark, out):
    def make_batch(seq, order_id):
        change = update(seq, hour=seq, order_id=order_id, demand=seq)
        return make_df(spark, [change], ORDER_UPDATES)

    def read_rows():
        return sorted(
            store.read().select("order_id", "demand", "change_type").collect()
        )

    store = OrderStore(out, most_layers=2)
    store.create(make_df(spark, [order(order_id="A"), order(order_id="B")]))
    with pytest.raises(InterruptedError), store.merging(make_batch(9, "A")):
        raise InterruptedError
    assert read_rows() == [("A", 10, "untouched"), ("B", 10, "untouched")]

    for seq, order_id in ((5, "A"), (2, "C"), (3, "C"), (4, "A")):
        store.merge(make_batch(seq, order_id))
    assert len(out.glob("v*/orders")) == 2
    assert read_rows() == [
        ("A", 5, "updated"),
        ("B", 10, "untouched"),
        ("C", 3, "inserted"),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_read_shuffles_only_changed_ids_and_leaves_no_catalog_entry(
    spark, awkward_dir, out
):
    inputs = Inputs(spark, awkward_dir)
    merged = incremental.upsert_orders(
        inputs.orders, inputs.updates, out / "it's 100% odd"
    )
    assert "Bucketed: true" in get_query_plan(merged)
    assert get_query_plan(merged).count(") Exchange") == 1
    assert merged.count() > inputs.orders.count()
    assert all(table.isTemporary for table in spark.catalog.listTables())
