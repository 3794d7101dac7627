"""Streaming ingestion of attributed facts into an append-only table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.numbers import sum_or_zero
from channelbook.operators.frames import aggregate
from channelbook.streaming.running import result_path, start


def append_facts(
    facts_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream facts to Parquet. The file sink's metadata log guarantees exactly-once appends."""
    writer = facts_df.writeStream.format("parquet").partitionBy("vertical")
    return start(writer.option("path", result_path(output)), output, every)


def summarize_deliveries(facts_df: DataFrame) -> DataFrame:
    """Aggregate row counts and units by vertical, label and export date."""
    return aggregate(
        facts_df,
        ["vertical", "label", "export_date"],
        fact_rows="count(*)",
        paid_rows="count_if(is_paid)",
        units=sum_or_zero("units"),
    )
