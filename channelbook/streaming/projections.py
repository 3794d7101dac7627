"""Streaming period-end projections per market, updated as sales and corrections arrive.

Each micro-batch appends only the affected series, and readers select the latest record per series
(merge-on-read). The table is periodically compacted to those records.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from channelbook.forecasting.projection import PROJECTION_COLUMNS, project_period_total
from channelbook.forecasting.series import (
    MARKET_KEYS,
    merge_packed_series,
    build_daily_series,
    pack_series,
)
from channelbook.operators.frames import with_columns, window_clause
from channelbook.operators.lookups import broadcast_if_small
from channelbook.settings.verticals import Vertical
from channelbook.sources.sinks import materialize
from channelbook.sources.stored import VersionedTable
from channelbook.streaming.running import (
    make_idempotent_batch_handler,
    read_result,
    start,
)

# Upper bound on the number of records stored per series.
BATCHES_PER_COMPACTION = 24


def start_projections_stream(
    sales: DataFrame,
    period_start: date,
    horizon: int,
    verticals: Collection[Vertical],
    output: str,
    every: str | None = None,
    vacuum: bool = False,
) -> StreamingQuery:
    """Start a stream that refits the series affected by each micro-batch of sales."""
    batch_handler = make_idempotent_batch_handler(
        output, partial(add_sales, period_start, horizon, verticals), vacuum
    )
    return start(sales.writeStream.foreachBatch(batch_handler), output, every)


def read_current_projections(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest projection for each series."""
    return _get_latest_records(read_result(spark, output)).select(
        *MARKET_KEYS, *PROJECTION_COLUMNS
    )


def add_sales(
    period_start: date,
    horizon: int,
    verticals: Collection[Vertical],
    table: VersionedTable,
    sales: DataFrame,
    batch: int,
) -> None:
    """Upsert the affected series. Projection and history share a row, so both update atomically."""
    affected_series_df = pack_series(build_daily_series(sales, verticals))
    if table.exists:
        affected_series_df = materialize(affected_series_df, "touched-series")
        existing_df = table.read().join(
            broadcast_if_small(affected_series_df), list(MARKET_KEYS), "left_semi"
        )
        affected_series_df = merge_packed_series(
            affected_series_df, _get_latest_records(existing_df)
        )
    projections_df = project_period_total(
        affected_series_df, period_start, horizon, verticals
    )
    updates_df = with_columns(
        projections_df.select(*MARKET_KEYS, *PROJECTION_COLUMNS, "days"),
        batch=f"{batch}L",
    )
    if len(table.partitions) < BATCHES_PER_COMPACTION:
        table.replace_partitions(updates_df, "concat('batch-', batch)", batch=batch)
    else:
        table.replace(_get_latest_records(table.read().unionByName(updates_df)), batch)


def _get_latest_records(df: DataFrame) -> DataFrame:
    ranked_df = with_columns(
        df, age=f"row_number() {window_clause(MARKET_KEYS, 'batch DESC')}"
    )
    return ranked_df.filter("age = 1").drop("age")
