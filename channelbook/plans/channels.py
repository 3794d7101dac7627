"""Jobs that track channel performance over time."""

from pyspark.sql import DataFrame, SparkSession

from channelbook.models.spend_response import daily_orders_and_spend, fit_spend_response
from channelbook.operators import sketches, trends
from channelbook.operators.report import monthly_reports
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import HISTORY_PERIOD, REPORT_PERIOD, Period
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import write_table


def channel_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders, units and voucher spend by vertical, channel and month, with exact subtotals."""
    return trends.channel_cube(ShopDataset(spark, input_dir).attributed())


def rolling_cost_per_order(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    window_days: int = 28,
) -> DataFrame:
    """Compute each performance channel's daily cost per order over a trailing window."""
    sources = ShopDataset(spark, input_dir).report_sources()
    return trends.rolling_cost_per_order(*sources, period, window_days)


def channel_month_over_month(
    spark: SparkSession, input_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Split each performance channel's monthly change in spend into volume and rate effects."""
    reports = monthly_reports(
        *ShopDataset(spark, input_dir).report_sources(), period.months()
    )
    return trends.month_over_month(reports)


def approx_channel_reach(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily ``reach_summaries`` and use them to estimate distinct orders and customers."""
    summaries = sketches.build_reach_summaries(
        ShopDataset(spark, input_dir).attributed(details=["mobile"])
    )
    path = f"{output_folder(spark, output)}/reach_summaries.parquet"
    return sketches.reach_by_period(write_table(summaries, path))


def spend_response_model(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate the orders associated with each million spent, by vertical and ledger channel."""
    shop = ShopDataset(spark, input_dir)
    return fit_spend_response(
        daily_orders_and_spend(shop.reportable(), shop.spend(), period)
    )
