"""Streaming source for the change feed, and the base class for jobs that consume it.

Updates may be duplicated or arrive arbitrarily late, and none may be lost, so no job sets a
watermark. Each job keeps only the columns it needs as state, on disk in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulfil.sources.schemas import ORDER_UPDATES
from fulfil.sources.storage import Location, job_scope
from fulfil.streaming.layers import AppendTable, LayeredTables

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(source: Location, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that appear in a folder, or a single file."""
    # By default Spark silently skips a file that is a week older than the newest it has seen.
    reader = source.spark.readStream.schema(ORDER_UPDATES).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.is_file():
        # The file source treats a plain path as a folder, so use a glob to match a single file.
        source = source.parent / f"{{{source.name}}}"
    return reader.parquet(source.path)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each combination of ``keys``. Only keys are stored as state.

    Deduplicates per input partition first, so a heavily duplicated row does not skew one task.
    """
    tagged_df = stream.withColumn("_part", F.spark_partition_id())
    return (
        tagged_df.dropDuplicates([*keys, "_part"])
        .drop("_part")
        .dropDuplicates(list(keys))
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``<out>/<name>``.

    Each micro-batch commits its changes together with its batch ID, so writes are idempotent when
    a batch is replayed after a restart.
    """

    name: str
    layout: Mapping[str, AppendTable]

    def __init__(self, out: Location):
        self.folder = out / self.name
        self.tables = LayeredTables(self.folder, self.layout)

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits the rows changed by each micro-batch."""

    @abstractmethod
    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch with its ID as ``batch`` metadata. Evaluate ``batch_df`` exactly once."""

    def result(self) -> DataFrame:
        """Read the latest version of the job's output table."""
        return self.tables.read(self.name)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if set, else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )
        checkpoint = (self.folder / "checkpoint").path
        with _use_state_store_defaults(feed.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(feed).awaitTermination()
        return self.result()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.tables.fact("batch", -1)
        if batch_id == last_batch_id:
            # State is only committed when a batch is evaluated, so evaluate replayed batches too.
            batch_df.write.save(format="noop", mode="append")
        elif batch_id == last_batch_id + 1:
            with job_scope(self.folder.spark):
                self.advance(batch_df, batch_id)
        else:
            raise ValueError(
                f"{self.folder.path} does not belong to the stream's checkpoint"
            )
