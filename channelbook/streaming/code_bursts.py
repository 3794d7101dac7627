"""Streaming detection of voucher redemption bursts from out-of-order bookings.

A late booking can merge two runs, and distinct order counts are not additive. Redemptions are
therefore stored in a log partitioned by order day, and each micro-batch recomputes only the
affected codes and days.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.dates import date_range, format_year_month
from channelbook.functions.sql import literal
from channelbook.operators.bursts import IS_BURST, MAX_GAP, find_runs, get_redemptions
from channelbook.operators.frames import with_columns
from channelbook.operators.lookups import broadcast_if_small
from channelbook.sources.folders import Folder
from channelbook.sources.sinks import materialize
from channelbook.sources.stored import VersionedTable
from channelbook.streaming.running import (
    make_idempotent_batch_handler,
    read_result,
    start,
)

# Also store non-burst runs that cross midnight: they determine which days must be read together.
_BURST_CANDIDATE_FILTER = f"{IS_BURST} OR date(first_at) != date(last_at)"

_CODE_DAY_KEYS = ["discount_code", "day"]

# Input partitions combined into each file for a day, so a busy day is still written in parallel.
_PARTITIONS_PER_FILE = 8


def start_code_bursts_stream(
    facts_df: DataFrame, output: str, every: str | None = None, vacuum: bool = False
) -> StreamingQuery:
    """Start a stream that updates the stored bursts after each micro-batch of facts."""
    batch_handler = make_idempotent_batch_handler(
        output, partial(add_redemptions, f"{output}/redemptions"), vacuum
    )
    return start(
        get_redemptions(facts_df).writeStream.foreachBatch(batch_handler), output, every
    )


def read_current_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts detected so far, including those that may still grow."""
    return read_result(spark, output).filter(IS_BURST)


def add_redemptions(
    log: str, runs: VersionedTable, arrived: DataFrame, batch: int
) -> None:
    """Write a micro-batch to the log, then recompute the runs for the affected codes and days."""
    arrived = materialize(arrived, "redemptions")
    _write_log_batch(log, arrived, batch)
    affected_days_df = _explode_days(
        arrived, f"order_time - {MAX_GAP}", f"order_time + {MAX_GAP}"
    )
    required_days_df = affected_days_df = materialize(
        affected_days_df.select(*_CODE_DAY_KEYS).distinct(), "touched-days"
    )
    if runs.exists:
        min_day, max_day = map(
            literal, affected_days_df.selectExpr("min(day)", "max(day)").first()
        )
        overlapping_runs_df = runs.read().filter(
            f"date(last_at) >= {min_day} AND date(first_at) <= {max_day}"
        )
        stale_runs_df = materialize(
            _filter_runs_by_code_days(overlapping_runs_df, affected_days_df),
            "stale-runs",
        )
        stale_days_df = _explode_days(stale_runs_df, "first_at", "last_at").select(
            *_CODE_DAY_KEYS
        )
        required_days_df = affected_days_df.union(stale_days_df)

    days = {day for (day,) in required_days_df.select("day").distinct().collect()}
    redemptions_df = with_columns(
        _read_day_partitions(log, arrived, days), day="date(order_time)"
    )
    redemptions_df = redemptions_df.join(
        broadcast_if_small(required_days_df), _CODE_DAY_KEYS, "left_semi"
    )
    updated_runs_df = _filter_runs_by_code_days(
        find_runs(redemptions_df).filter(_BURST_CANDIDATE_FILTER), affected_days_df
    )

    months = {day.isoformat().rsplit("-", 1)[0] for day in days}
    if runs.exists:
        join_keys = ["discount_code", "first_at"]
        unchanged_runs_df = runs.read(months).join(
            broadcast_if_small(stale_runs_df), join_keys, "left_anti"
        )
        updated_runs_df = updated_runs_df.unionByName(unchanged_runs_df)
    runs.replace_partitions(
        updated_runs_df, format_year_month("date(first_at)"), months, batch
    )


def _write_log_batch(log: str, arrived: DataFrame, batch: int) -> None:
    """Write a micro-batch partitioned by day and batch id, so a replay overwrites its own data."""
    df = with_columns(arrived, order_day="date(order_time)", batch=str(batch))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_columns(
        df, share=f"spark_partition_id() DIV {_PARTITIONS_PER_FILE}"
    )
    writer = (
        salted_df.repartition(num_partitions, "order_day", "share")
        .drop("share")
        .write.mode("overwrite")
    )
    writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("order_day", "batch").parquet(log)


def _read_day_partitions(
    log: str, template_df: DataFrame, days: Collection[date]
) -> DataFrame:
    """Read the log partitions for ``days`` without listing files in other partitions."""
    folder = Folder(template_df.sparkSession, log)
    partition_names = sorted(
        {f"order_day={day}" for day in days}.intersection(folder.names())
    )
    reader = template_df.sparkSession.read.schema(template_df.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*map(folder.child, partition_names))


def _explode_days(rows: DataFrame, since: str, until: str) -> DataFrame:
    """Explode each row into one row per ``day`` in its time range."""
    return with_columns(
        rows, day=f"explode({date_range(f'date({since})', f'date({until})')})"
    )


def _filter_runs_by_code_days(runs: DataFrame, code_days_df: DataFrame) -> DataFrame:
    """Return the runs that overlap any day listed for their discount code."""
    run_days_df = _explode_days(runs, "first_at", "last_at")
    matched_df = run_days_df.join(
        broadcast_if_small(code_days_df), _CODE_DAY_KEYS, "left_semi"
    )
    return matched_df.select(*runs.columns).distinct()
