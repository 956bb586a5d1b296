"""Query plan tuning based on Spark's size estimates. Results are never affected."""

from pyspark.sql import DataFrame


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that fits in one scan task to parallelize expensive per-row work."""
    if _estimate_size_bytes(df) > _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
