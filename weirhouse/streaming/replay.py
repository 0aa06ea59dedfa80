"""Replay stored tables through a streaming job, to backfill it or compare it with a batch job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.frames import tasks_for
from weirhouse.sources.workspace import temporary_folder
from weirhouse.streaming.runner import StreamRunner, read_parquet_stream


def replay(
    tables: Sequence[DataFrame], job: Callable[..., None], deliveries: int = 3
) -> None:
    """Split the tables into `deliveries` chunks and run the job after delivering each one.

    The job is called as `job(*streams, runner=...)`, restarting from its checkpoint each time.
    Rows are assigned round-robin, so they arrive out of order and duplicates arrive separately.
    """
    spark = tables[0].sparkSession
    with temporary_folder(spark, "replay") as folder:
        table_dirs = [
            (folder / f"waiting-{i}", folder / f"inbox-{i}") for i in range(len(tables))
        ]
        streams = []
        for df, (staging_dir, input_dir) in zip(tables, table_dirs):
            chunked_df = df.withColumn(
                "delivery", F.monotonically_increasing_id() % deliveries
            )
            chunked_df.write.partitionBy("delivery").parquet(staging_dir.uri)
            input_dir.make_folder()
            streams.append(read_parquet_stream(spark, input_dir.uri, df.schema))
        runner = StreamRunner(
            (folder / "checkpoint").uri, state_partitions=max(map(tasks_for, tables))
        )
        for delivery_id in range(deliveries):
            for staging_dir, input_dir in table_dirs:
                if (partition_dir := staging_dir / f"delivery={delivery_id}").exists():
                    partition_dir.move_to(input_dir / f"delivery-{delivery_id}")
            job(*streams, runner=runner)
