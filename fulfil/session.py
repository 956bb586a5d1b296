"""Spark session setup with the configuration the jobs are designed for."""

from collections.abc import Mapping
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile larger methods, which the order features would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fulfil").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Serialize these modules with the tasks that use them, so executors need not install them."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
