"""Read and write Parquet tables and CSV datasets.

Writers require a target folder that does not exist yet, and return the data read back from it.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fulfil.sources.storage import Location, allocate_intermediate_folder

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each is read by a single task.
_ROWS_PER_CSV_FILE = 1_000_000

_MAX_INLINE_ROWS = 10_000


def read_table(source: Location, schema: StructType | None = None) -> DataFrame:
    if schema is None:
        return source.spark.read.parquet(source.path)
    # Spark puts partition columns last, regardless of their position in the schema.
    df = source.spark.read.schema(schema).parquet(source.path)
    return df if df.columns == schema.names else df.select(*schema.names)


def write_table(
    frame: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.parquet(target.path, partitionBy=list(partition_by) or None)
    return read_table(target, frame.schema)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage so it is computed only once.

    Unlike a cache, the table survives executor loss and gives Spark accurate size statistics.
    """
    return write_table(frame, allocate_intermediate_folder(frame.sparkSession, label))


def materialize_summary(frame: DataFrame, label: str) -> DataFrame:
    """Inline a small, narrow result in the plan, or ``materialize`` it if it has too many rows."""
    head = frame.limit(_MAX_INLINE_ROWS + 1).toArrow()
    if head.num_rows > _MAX_INLINE_ROWS:
        return materialize(frame, label)
    return frame.sparkSession.createDataFrame(head, frame.schema)


def write_csv(frame: DataFrame, target: Location) -> DataFrame:
    """Write CSV files with headers. Nulls become empty fields and empty strings become ``""``."""
    writer = frame.write.options(**CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE)
    writer.csv(target.path, lineSep="\n")
    return read_csv(target, frame.schema)


def read_csv(source: Location, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv``, preserving values exactly."""
    # Spark reads an unquoted empty field as ``nullValue``. With the default (the empty string),
    # quoted empty strings would also become null.
    reader = source.spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex)
    return reader.csv(
        source.path, schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
