"""Readers for external files: CSV extracts with human-readable headers and raw order files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from fulfil.sources.files import CSV_DIALECT, materialize
from fulfil.sources.storage import Location

# Headers that differ from the column name by more than case and whitespace.
_HEADER_ALIASES = {
    "warehouse": "warehouse_id",
    "supplier": "supplier_id",
    "distance": "distance_km",
}


def _normalize_column_name(header: str) -> str:
    name = header.strip().lower().replace(" ", "_")
    return _HEADER_ALIASES.get(name, name)


def _requires_multiline_read(source: Location) -> bool:
    """Return whether a quoted value may span lines. Large inputs are checked by a parallel scan."""
    spark = source.spark
    if (
        source.size()
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return True
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    return (
        not spark.read.text(source.path, recursiveFileLookup=True)
        .filter(has_unbalanced_quotes)
        .isEmpty()
    )


def read_titled_csv(source: Location, schema: StructType) -> DataFrame:
    """Read a CSV extract with human-readable headers such as ``Order ID``, in any order.

    Columns not in the schema are dropped. Missing columns, malformed values and mismatched headers
    across files raise an error. Large files are split across tasks unless a value spans lines.
    """
    reader = source.spark.read.options(
        **CSV_DIALECT,
        multiLine=_requires_multiline_read(source),
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    headers = {
        _normalize_column_name(header): header
        for header in reader.csv(source.path).columns
    }
    if missing_cols := [name for name in schema.names if name not in headers]:
        raise ValueError(f"{source.path} lacks the columns {', '.join(missing_cols)}")
    file_schema = StructType()
    for name, header in headers.items():
        file_schema.add(
            header, schema[name].dataType if name in schema.names else "string"
        )
    extract_df = reader.csv(source.path, file_schema, enforceSchema=False)
    return extract_df.toDF(*headers).select(*schema.names)


def read_lines(source: Location) -> DataFrame:
    """Read text files recursively, numbering lines per file and globally in arrival order.

    ``file_name`` is the path relative to the folder and breaks ties in arrival time. Files with a
    leading dot or underscore are treated as still being written. An empty folder raises an error.
    Tasks read files by block, so a line number is the position within the block plus the line count
    of the preceding blocks. Only one summary row per block is sorted.
    """
    text_df = source.spark.read.text(source.path, recursiveFileLookup=True)
    if text_df.isEmpty():
        raise FileNotFoundError(f"there are no order files below {source.path}")
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    base_uri = (source.parent if source.is_file() else source).uri.rstrip("/") + "/"
    block_keys = ["arrived", "file_name", "block_start"]
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_modification_time").alias("arrived"),
            F.substr(path, F.lit(len(base_uri) + 1)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        ),
        "text-lines",
    )

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum(F.count("*")).over(window.orderBy(*block_keys)) - F.max("serial")

    offsets_df = lines_df.groupBy(*block_keys).agg(
        compute_offset(Window.partitionBy()).alias("overall"),
        compute_offset(Window.partitionBy("file_name")).alias("in_file"),
    )
    return lines_df.join(materialize(offsets_df, "line-shifts"), block_keys).select(
        (F.col("serial") + F.col("overall")).alias("line_id"),
        "file_name",
        (F.col("serial") + F.col("in_file")).cast("int").alias("line_no"),
        "line_text",
    )
