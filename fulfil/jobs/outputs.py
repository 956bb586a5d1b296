"""Helpers for writing job outputs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fulfil.sources.files import write_csv, write_table
from fulfil.sources.storage import Location

T = TypeVar("T")

# Job outputs read back from storage, keyed by name.
Outputs = dict[str, DataFrame]


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_reports(folder: Location, **reports: DataFrame) -> Outputs:
    """Write each report as a CSV dataset to ``folder / name``."""
    writes = {
        name: partial(write_csv, report, folder / name)
        for name, report in reports.items()
    }
    return run_concurrently(folder.spark, writes)


def write_tables(folder: Location, **tables: DataFrame) -> Outputs:
    """Write each DataFrame as a Parquet table to ``folder / name``."""
    writes = {
        name: partial(write_table, table, folder / name)
        for name, table in tables.items()
    }
    return run_concurrently(folder.spark, writes)
