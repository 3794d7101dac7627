"""Shared helpers for streaming queries that keep checkpoints and results in one output folder."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from channelbook.sources.stored import VersionedTable

# For state that grows with the data: store it on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For state of a few thousand rows, where extra partitions only add files to every micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


def result_path(output: str) -> str:
    """Return the path of the result table within a stream's ``output`` folder."""
    return f"{output}/result"


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """Read the result table as of the last committed micro-batch."""
    return VersionedTable(spark, result_path(output)).read()


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a streaming query with a trigger interval such as ``"5 minutes"``.

    Without an interval, use ``availableNow`` to process the existing files and then stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def make_idempotent_batch_handler(
    output: str,
    update_table: Callable[[VersionedTable, DataFrame, int], None],
    vacuum: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that skips a micro-batch committed before a restart."""
    table = None

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        nonlocal table
        table = table or VersionedTable(
            batch_df.sparkSession, result_path(output), vacuum
        )
        if table.has_batch(batch):
            # Write to the noop sink: the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            update_table(table, batch_df, batch)

    return process_batch


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started in the block keep their own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
