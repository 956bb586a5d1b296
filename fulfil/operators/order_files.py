"""Strict parsing of CSV order lines.

Spark's CSV reader accepts stray quotes and padded numbers, and silently rounds decimals. Such
orders from external channels must be rejected with a reason, so lines are validated against the
grammar with built-in regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField

from fulfil.functions.aggregates import row_count
from fulfil.functions.numeric import coalesce_zero
from fulfil.primitives.versions import get_latest_records
from fulfil.sources.schemas import ORDER_FILE_LINES, ORDERS, REQUIRED_ORDER_COLUMNS

# A quoted, unquoted or empty field. Possessive quantifiers keep matching linear and prevent
# stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def _value_pattern(field: StructField) -> str | None:
    """Return the regex that the field's values must match, or None for string fields."""
    match field.dataType:
        case DateType():
            return r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case IntegerType():
            return r"-?[0-9]++"
        case DecimalType(scale=scale):
            return rf"-?[0-9]++(?:\.[0-9]{{1,{scale}}})?"
    return None


def _unquote(token: Column) -> Column:
    unquoted = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unquoted).otherwise(token)


def _fields(line: Column) -> Column:
    """Split a line into unquoted field values; return null if its quoting is malformed."""
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(tokens, _unquote)
    )


def _cast_field(field: StructField, raw_value: Column) -> Column:
    if (pattern := _value_pattern(field)) is None:
        return F.when(raw_value != "", raw_value)
    return F.when(
        raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(field.dataType)
    )


def _rejection_reason() -> Column:
    """Return the first error in a line's ``fields`` and typed columns, or null if it is valid."""

    def build_field_error(column: Column, raw_value: Column) -> Column:
        return F.when(raw_value != "", F.concat(F.lit("invalid "), column)).when(
            column.isin(*REQUIRED_ORDER_COLUMNS), F.concat(F.lit("missing "), column)
        )

    null_columns = F.array(
        *[F.when(F.isnull(column), column) for column in ORDERS.names]
    )
    return (
        F.when(F.isnull("fields"), "malformed quoting")
        .when(F.size("fields") != len(ORDERS), f"not {len(ORDERS)} fields")
        .otherwise(
            F.get(
                F.array_compact(F.zip_with(null_columns, "fields", build_field_error)),
                0,
            )
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed order columns and an ``outcome`` (skipped, rejected or accepted).

    A rejected line keeps its text and gets a ``reason``; headers and empty lines are skipped.
    """
    line_text = F.col("line_text")
    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(ORDERS.names)
    }
    is_skipped = (F.col("line_no") == 1) | line_text.isNull() | (line_text == "")
    is_rejected = F.col("reason").isNotNull()
    outcome = (
        F.when(is_skipped, "skipped")
        .when(is_rejected, "rejected")
        .otherwise("accepted")
    )
    return (
        lines.withColumn("fields", _fields(line_text))
        .withColumns(
            {field.name: _cast_field(field, raw_values[field.name]) for field in ORDERS}
        )
        .withColumn("reason", F.when(~is_skipped, _rejection_reason()))
        .withColumns({"outcome": outcome, "line_text": F.when(is_rejected, line_text)})
        .select(*ORDER_FILE_LINES.names, "outcome", "reason", *ORDERS.names)
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("outcome") == "rejected").select(
        *ORDER_FILE_LINES.names, "reason"
    )


def get_latest_accepted_orders(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by order ID, keeping the last one received."""
    accepted = parsed.filter(F.col("outcome") == "accepted")
    return get_latest_records(
        accepted.select(*ORDERS.names, "line_id", "file_name"),
        ["order_id"],
        ["line_id"],
    )


def file_report(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count each file's lines by outcome; the four counts add up to ``lines``."""
    outcome_counts = parsed.groupBy("file_name").agg(
        row_count().alias("lines"),
        *[
            F.count_if(F.col("outcome") == o).alias(o)
            for o in ("skipped", "rejected", "accepted")
        ],
    )
    loaded_counts = loaded.groupBy("file_name").agg(row_count().alias("loaded"))
    return outcome_counts.join(loaded_counts, "file_name", "left").select(
        "file_name",
        "lines",
        "skipped",
        "rejected",
        (F.col("accepted") - coalesce_zero("loaded")).alias("superseded"),
        coalesce_zero("loaded").alias("loaded"),
    )
