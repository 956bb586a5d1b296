"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from fulfil.catalog import QUERIES
from fulfil.cli import main
from fulfil.sources.snapshots import Snapshots
from tests.builders import (
    order,
    make_product,
    make_supplier,
    make_warehouse,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def shop(tmp_path):
    return write_inputs(
        tmp_path / "in",
        raw_orders=[order(), order(region="South", selling_price=250)],
        dim_products=[make_product()],
        dim_suppliers=[make_supplier()],
        dim_warehouses=[make_warehouse()],
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.summary in stdout for name, query in QUERIES.items()
    )


def test_sql_runs_on_refresh_output(shop, out, capsys):
    assert main(["refresh", "--input", shop, "--output", out.path, "--strict"]) == 0
    assert "350.000" in capsys.readouterr().out
    statement = "SELECT min(margin_tier) FROM order_margin_tiers"
    assert main(["sql", statement, "--model", out.path]) == 0
    assert "High Margin" in capsys.readouterr().out
    assert main(["query", "warehouse_revenue_profit", "--model", out.path]) == 0
    assert "Northport" in capsys.readouterr().out
    assert (
        main(["measure", "total_revenue", "--by", "product.brand", "--model", out.path])
        == 0
    )
    assert "Acme|      350.000" in capsys.readouterr().out


def test_query_output_is_saved_and_replaced_on_rerun(shop, out):
    for _ in range(2):
        assert (
            main(["query", "carrier_cost_share", "--input", shop, "--output", out.path])
            == 0
        )
    assert Snapshots(out / "carrier_cost_share").current().glob("*.csv")


def test_slicers_apply_only_to_queries_that_support_them(shop, capsys):
    assert main(["query", "kpi_cards", "--input", shop, "--region", "South"]) == 0
    assert "total_revenue|250.0" in capsys.readouterr().out.replace(" ", "")
    assert main(["query", "null_audit", "--input", shop, "--region", "South"]) == 1
    assert "takes no slicers" in capsys.readouterr().err


def test_measure_applies_where_filter(shop, capsys):
    options = ["--by", "year(order_date)", "--where", "region = 'South'"]
    assert main(["measure", "total_revenue", "--input", shop, *options]) == 0
    assert "2024|       250.00" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(awkward_dir, out, capsys):
    assert (
        main(["stream", "reorder_alerts", "--input", awkward_dir, "--output", out.path])
        == 0
    )
    assert "out_of_stock" in capsys.readouterr().out


def test_missing_input_reports_error_without_traceback(tmp_path, capsys):
    assert main(["query", "null_audit", "--input", str(tmp_path)]) == 1
    assert "raw_orders" in capsys.readouterr().err


def test_documentation_lists_every_query():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert all(
        f"`{name}`" in docs and query.summary in docs for name, query in QUERIES.items()
    )
