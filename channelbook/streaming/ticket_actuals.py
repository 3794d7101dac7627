"""Streaming daily totals of orders, units and voucher spend for a ticket vertical.

An order's tickets may span micro-batches, so orders and vouchers use stateful deduplication. State
is distributed by order id, and the cost of a batch is proportional to its size. Keys are looked up
individually in the on-disk state store. Aggregating by order would hold a task's share of the batch
in memory, whereas here each task holds only daily sums, regardless of backlog size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.numbers import sum_or_zero
from channelbook.operators.frames import aggregate, cast_to_double, union_by_name
from channelbook.operators.measures import mark_voucher_spend
from channelbook.sources.stored import VersionedTable
from channelbook.streaming.running import (
    LARGE_STATE_CONF,
    make_idempotent_batch_handler,
    read_result,
    start,
    stream_settings,
)

_DAY_LABEL_KEYS = ["order_date", "label"]


def build_contribution_stream(tickets_df: DataFrame) -> DataFrame:
    """Build a stream of daily increments: ticket units plus deduplicated orders and vouchers."""
    dated_df = mark_voucher_spend(tickets_df.filter("order_date IS NOT NULL"))
    orders_df = dated_df.filter("order_id IS NOT NULL").select(
        *_DAY_LABEL_KEYS, "order_id", "voucher_amount"
    )
    # The row with a null amount represents the order itself.
    amount_expr = "explode(array_distinct(array(NULL, voucher_amount))) AS amount"
    deduplicated_df = (
        _deduplicate_arrow_batches(orders_df)
        .selectExpr(*_DAY_LABEL_KEYS, "order_id", amount_expr)
        .dropDuplicates()
    )
    increments_df = deduplicated_df.selectExpr(
        *_DAY_LABEL_KEYS, "bigint(amount IS NULL) AS orders", "amount AS voucher_spend"
    )
    return union_by_name(
        [
            increments_df,
            dated_df.selectExpr(*_DAY_LABEL_KEYS, "0L AS orders", "units AS tickets"),
        ]
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to reduce skew from very large orders."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def add_claims(table: VersionedTable, claims: DataFrame, batch: int) -> None:
    """Add a micro-batch's units, new orders and voucher spend to the stored daily totals."""
    daily_totals_df = aggregate(
        union_by_name([claims, table.read()]) if table.exists else claims,
        _DAY_LABEL_KEYS,
        orders="sum(orders)",
        tickets="sum(tickets)",
        voucher_spend=sum_or_zero("voucher_spend"),
    )
    table.replace(daily_totals_df.coalesce(1), batch)


def start_ticket_actuals_stream(
    tickets_df: DataFrame, output: str, every: str | None = None, vacuum: bool = False
) -> StreamingQuery:
    """Start a stream that updates totals by day and label after each micro-batch of tickets."""
    writer = build_contribution_stream(tickets_df).writeStream.outputMode("append")
    with stream_settings(tickets_df.sparkSession, LARGE_STATE_CONF):
        return start(
            writer.foreachBatch(
                make_idempotent_batch_handler(output, add_claims, vacuum)
            ),
            output,
            every,
        )


def read_current_ticket_actuals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current daily totals."""
    return cast_to_double(read_result(spark, output), "voucher_spend")
