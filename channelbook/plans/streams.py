"""Streaming jobs that incrementally update results as new files arrive.

Each job writes to its own subdirectory of ``output``. Rerunning a job with the same ``output``
resumes it, processing only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.plans.attribution import FACT_COLUMNS, FACT_DETAILS
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import FORECAST_HORIZON, REPORT_PERIOD
from channelbook.sources.feeds import AVAILABLE_NOW, Feed
from channelbook.sources.folders import output_folder
from channelbook.streaming.budget_alerts import start_budget_alerts_stream
from channelbook.streaming.code_bursts import (
    read_current_bursts,
    start_code_bursts_stream,
)
from channelbook.streaming.facts import append_facts, summarize_deliveries
from channelbook.streaming.projections import (
    read_current_projections,
    start_projections_stream,
)
from channelbook.streaming.running import read_result, result_path
from channelbook.streaming.ticket_actuals import (
    read_current_ticket_actuals,
    start_ticket_actuals_stream,
)


def stream_attributed_facts(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    feed: Feed = AVAILABLE_NOW,
) -> DataFrame:
    """Attribute incoming exports, append them to a table exactly once, and summarize the table."""
    output = f"{output_folder(spark, output)}/live_facts"
    facts = (
        ShopDataset(spark, input_dir, feed)
        .attributed(details=FACT_DETAILS)
        .select(*FACT_COLUMNS)
    )
    append_facts(facts, output, feed.every).awaitTermination()
    return summarize_deliveries(
        spark.read.schema(facts.schema).parquet(result_path(output))
    )


def stream_train_actuals(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    feed: Feed = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate train orders, seats and voucher spend by day and channel."""
    output = f"{output_folder(spark, output)}/train_actuals"
    tickets = ShopDataset(spark, input_dir, feed).attributed("train")
    start_ticket_actuals_stream(
        tickets, output, feed.every, feed.vacuum
    ).awaitTermination()
    return read_current_ticket_actuals(spark, output)


def stream_budget_alerts(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    feed: Feed = AVAILABLE_NOW,
) -> DataFrame:
    """Update the list of overspent monthly budgets as ledger entries arrive."""
    shop = ShopDataset(spark, input_dir, feed)
    output = f"{output_folder(spark, output)}/budget_alerts"
    spend, plan = shop.spend(), shop.marketing_plan()
    start_budget_alerts_stream(
        spend, plan, output, feed.every, feed.vacuum
    ).awaitTermination()
    return read_result(spark, output)


def stream_code_bursts(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    feed: Feed = AVAILABLE_NOW,
) -> DataFrame:
    """Detect leaked voucher codes from bursts of bus bookings that redeem the same code."""
    output = f"{output_folder(spark, output)}/code_bursts"
    bookings = ShopDataset(spark, input_dir, feed).reportable("bus")
    start_code_bursts_stream(
        bookings, output, feed.every, feed.vacuum
    ).awaitTermination()
    return read_current_bursts(spark, output)


def stream_period_projection(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    feed: Feed = AVAILABLE_NOW,
    start: date = REPORT_PERIOD.start,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Update each market's period-end projection as sales and corrections arrive."""
    shop = ShopDataset(spark, input_dir, feed)
    output = f"{output_folder(spark, output)}/projections"
    sales = shop.sales_history()
    verticals = list(shop.verticals.values())
    query = start_projections_stream(
        sales, start, horizon, verticals, output, feed.every, feed.vacuum
    )
    query.awaitTermination()
    return read_current_projections(spark, output)
