"""Tests for file I/O, storage locations and snapshots."""

import os
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fulfil.jobs.outputs import run_concurrently
from fulfil.sources import schemas
from fulfil.sources.extracts import read_lines
from fulfil.sources.files import (
    materialize,
    materialize_summary,
    write_csv,
    write_table,
)
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import Snapshots
from fulfil.sources.storage import Location, scratch_folder, get_shared_folder
from tests.builders import EDGE_CASE_TEXTS, make_df, order, make_supplier, update
from tests.comparison import assert_same_rows


def test_csv_round_trip_preserves_values_including_empty_strings_and_nulls(spark, out):
    rows = [
        update(i, hour=i / 7, carrier=text, ship_date=None, order_date=date(1500, 1, 1))
        for i, text in enumerate([*EDGE_CASE_TEXTS, None, "\ufeff", "\0", "x" * 70_000])
    ]
    df = make_df(spark, rows, schemas.ORDER_UPDATES)
    assert_same_rows(write_csv(df, out), df)


def test_csv_columns_are_mapped_from_display_headers(spark, tmp_path):
    (tmp_path / "dim_suppliers.csv").write_bytes(
        b"Supplier Name,Supplier,Notes,Defect Rate,Avg Lead Time Days,Reliability Score\r\n"
        b'"Acme, ""Works""",S1,ignored,0.02,4,0.9\r\n'
    )
    expected = make_df(
        spark, [make_supplier(supplier_name='Acme, "Works"')], schemas.SUPPLIERS
    )
    assert_same_rows(Inputs(spark, tmp_path).suppliers, expected)


def test_csv_missing_schema_column_is_rejected(spark, tmp_path):
    (tmp_path / "dim_carriers.csv").write_text("Carrier\nSwift\n")
    with pytest.raises(ValueError, match="reliability_modifier"):
        Inputs(spark, tmp_path).table("dim_carriers")


def test_csv_files_with_inconsistent_column_order_are_rejected(spark, tmp_path):
    csv_dir = tmp_path / "region_access.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("User Name,Region\nsomeone,North\n")
    (csv_dir / "b.csv").write_text("Region,User Name\nSouth,someone\n")
    with pytest.raises(Py4JJavaError, match="header"):
        Inputs(spark, tmp_path).table("region_access").collect()


def test_lines_are_numbered_across_splits_in_file_arrival_order(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    line_counts = {"late.csv": 300, "early.csv": 7}
    (tmp_path / "order_files").mkdir()
    for name, count in line_counts.items():
        file = tmp_path / "order_files" / name
        file.write_text(
            "".join(f"{name} {line_no}\r\n" for line_no in range(1, count + 1))
        )
        os.utime(file, (count, count))
    lines = sorted(read_lines(Location(spark, str(tmp_path / "order_files"))).collect())
    assert [line.line_id for line in lines] == list(range(1, 308))
    assert [line.line_no for line in lines] == [*range(1, 8), *range(1, 301)]
    assert all(line.line_text == f"{line.file_name} {line.line_no}" for line in lines)


def make_order_line(order_id):
    return ",".join(map(str, order(order_id=order_id).values()))


@pytest.mark.parametrize(
    ("name", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_read_in_place_and_split_unless_multiline(
    spark, configure, tmp_path, name, is_split
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    file = tmp_path / "region_access.csv"
    file.write_text("User Name,Region\n" + f"{name},North\n" * 200)
    access_df = Inputs(spark, tmp_path).table("region_access")
    assert access_df.inputFiles() == [file.as_uri()]
    assert (access_df.select(F.spark_partition_id()).distinct().count() > 1) == is_split
    assert access_df.groupBy(*access_df.columns).count().drop(
        "user_name"
    ).collect() == [("North", 200)]


def test_publish_cleans_up_intermediate_tables(spark, out):
    def write_intermediate():
        return Location(spark, materialize(spark.range(3), "numbers").inputFiles()[0])

    with Snapshots(out).publish():
        files = [
            write_intermediate(),
            run_concurrently(spark, {"in a thread": write_intermediate})["in a thread"],
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert write_intermediate().exists()


@pytest.mark.parametrize(
    ("rows", "is_stored"), [(0, False), (10_000, False), (10_001, True)]
)
def test_summary_preserves_row_count_and_is_written_only_when_large(
    spark, rows, is_stored
):
    summary_df = materialize_summary(spark.range(rows), "numbers")
    assert (summary_df.count(), bool(summary_df.inputFiles())) == (rows, is_stored)


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert get_shared_folder(spark).contains(Location(spark, file))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_publish_keeps_previous_version_current(out):
    snapshots = Snapshots(out)
    with pytest.raises(FileNotFoundError):
        snapshots.current()
    with snapshots.publish() as first:
        (first / "table").touch()
    with pytest.raises(InterruptedError), snapshots.publish() as interrupted:
        (interrupted / "table").touch()
        raise InterruptedError
    assert snapshots.current().name == first.name
    assert snapshots.next_version() == 1

    with snapshots.publish() as second:
        assert not second.exists()
    assert [version.name for version in snapshots.history()] == [
        second.name,
        first.name,
    ]


def test_long_running_writer_expires_only_its_own_snapshots(out):
    for snapshots, num_versions in ((Snapshots(out), 1), (Snapshots(out, keep=2), 12)):
        for _ in range(num_versions):
            with snapshots.publish():
                pass
    assert [int(version.name[1:10]) for version in Snapshots(out).history()] == [
        12,
        11,
        0,
    ]


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark, "trial") as scratch:
        (scratch / "data").touch()
        raise InterruptedError
    assert not scratch.exists()


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_do_not_overwrite_existing_output(spark, out, write):
    (out / "precious").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark.range(1), out)
    assert (out / "precious").exists()
