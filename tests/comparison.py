"""Helpers for comparing Spark results with DuckDB results and with each other."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for source in Path(data_dir).glob("*.parquet"):
            pattern = source / "*.parquet" if source.is_dir() else source
            connection.execute(f"CREATE VIEW {source.stem} AS FROM '{pattern}'")
        return pa.table(connection.sql(query))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    found, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (found, expected)
    )
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
