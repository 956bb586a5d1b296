"""Deduplicate records by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls sorting first.

    This is an aggregation, so versions are reduced before the shuffle no matter how many a key
    has. It also works on streaming DataFrames.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias(
        "_winner"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )
