"""Read folders as streams, and apply each micro-batch to stored tables exactly once.

Spark reprocesses a batch if the job stopped before finishing it. Every job here tolerates that,
either because its writes are idempotent or because it uses `MicroBatch.once`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.session import temporary_settings
from weirhouse.sources.tables import Table, Tags

# Without a watermark, state eventually outgrows the heap. Session settings override these defaults.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its streaming query id and batch id."""

    rows: DataFrame
    stream_id: str
    number: int

    def once(self, table: Table, write: Callable[[Tags], None]) -> None:
        """Call `write` unless this batch has already been committed to the table.

        `write` must store the tags it is given, so that rows and progress commit atomically.
        """
        progress_tag = f"last_batch_of_{self.stream_id}"
        if int(table.tags().get(progress_tag, -1)) < self.number:
            write({progress_tag: str(self.number)})


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming job with the given checkpoint, trigger and state settings.

    Processes all batches not yet recorded in `checkpoint`, and returns once caught up. If `every`
    is set, such as "1 minute", it keeps polling for new data at that interval instead.
    `state_partitions` is fixed on first start and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def run(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> None:
        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in ROCKSDB_STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(dispatch_batch)
        # A query copies the session settings at startup, so they can be restored right after.
        with _query_start_lock, temporary_settings(spark, settings):
            query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
