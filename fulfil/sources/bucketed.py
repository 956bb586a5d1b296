"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog. The layout is stored in the table's folder, and an
external table is registered just long enough to write or open it, so no persistent metastore is
needed.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fulfil.sources.storage import Location

_LAYOUT_FILE = "_layout.json"


def write_bucketed(
    df: DataFrame, target: Location, *keys: str, shuffle: bool = True
) -> None:
    """Write a table with one single-file bucket per configured shuffle partition.

    With ``shuffle=False``, each task writes a file for every bucket it has rows for, which works
    well when each task holds only a few keys.
    """
    num_buckets = int(target.spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle:
        df = df.repartition(num_buckets, *keys)
    writer = df.write.bucketBy(num_buckets, *keys)
    with _temporary_table_name(target.spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=target.uri)
    layout = {"schema": df.schema.toNullable().jsonValue(), "buckets": num_buckets}
    (target / _LAYOUT_FILE).write_text(json.dumps(layout))


def read_bucketed(source: Location, *keys: str) -> DataFrame:
    layout = json.loads((source / _LAYOUT_FILE).read_text())
    escaped_path = source.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(source.spark) as table_name:
        source.spark.sql(
            f"CREATE TABLE {table_name} ({StructType.fromJson(layout['schema']).toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {layout['buckets']:d} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return source.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"fulfil_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
