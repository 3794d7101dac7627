"""Jobs that build the full and per-vertical actuals reports and the monthly report history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import require_at_least
from channelbook.functions.dates import in_period
from channelbook.operators.facts import (
    filter_period,
    keep_fulfilled,
    is_in_legacy_period,
)
from channelbook.operators.merge import filter_latest_deliveries
from channelbook.operators.report import (
    MEASURES,
    assemble_report,
    ledger_amounts,
    create_lines_df,
    monthly_reports,
    order_amounts,
    paid_search_amounts,
    period_report,
)
from channelbook.operators.spend import legacy_spend, get_unparseable_entries
from channelbook.plans.shop import ShopDataset
from channelbook.session import run_concurrently
from channelbook.settings.layout import REPORT_LINES
from channelbook.settings.periods import HISTORY_PERIOD, REPORT_PERIOD, Period
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import materialize, write_report, write_table
from channelbook.sources.stored import VersionedTable


def actuals_report(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write spend, orders, units and unit costs by vertical and channel to ``actuals.csv``.

    Ledger entries with an unparseable date or cost are written to ``unreadable_entries``.
    """
    shop = ShopDataset(spark, input_dir)
    output_dir = output_folder(spark, output)
    report = shop.report(period)
    unparseable_entries = get_unparseable_entries(shop.spend_ledger())
    result, _ = run_concurrently(
        spark,
        partial(
            write_report,
            report,
            f"{output_dir}/actuals.csv",
            ["row_no"],
            first_column="channel",
        ),
        partial(
            write_table, unparseable_entries, f"{output_dir}/unreadable_entries.parquet"
        ),
    )
    return result


def _select_report_columns(report: DataFrame) -> DataFrame:
    return report.orderBy("row_no").select("channel", *MEASURES)


def hotel_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return domestic hotel actuals by channel, measured in room nights."""
    return _select_report_columns(ShopDataset(spark, input_dir).report(period, "hotel"))


def flight_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return domestic flight actuals by channel, measured in tickets."""
    return _select_report_columns(
        ShopDataset(spark, input_dir).report(period, "flight")
    )


def bus_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return bus actuals by channel, measured in seats."""
    return _select_report_columns(ShopDataset(spark, input_dir).report(period, "bus"))


def int_flight_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return international flight actuals by channel, counting each order's voucher once."""
    return _select_report_columns(
        ShopDataset(spark, input_dir).report(period, "int_flight")
    )


def int_hotel_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return international hotel actuals by channel, measured in room nights."""
    return _select_report_columns(
        ShopDataset(spark, input_dir).report(period, "Inthotel")
    )


def train_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return train actuals by channel, measured in paid seats; each order's voucher counts once."""
    return _select_report_columns(ShopDataset(spark, input_dir).report(period, "train"))


def brand_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return brand spend by channel in the report layout. The brand vertical has no orders."""
    spend = ShopDataset(spark, input_dir).spend()
    return _select_report_columns(
        period_report(spark, period, spend=spend, verticals=["brand"])
    )


def fulfilled_hotel_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return both hotel reports limited to fulfilled stays, for exports not filtered at source."""
    shop = ShopDataset(spark, input_dir)
    hotel_verticals = shop.verticals_with("fulfilled")
    facts, spend, paid_orders = shop.report_sources(
        *hotel_verticals, details=["fulfilled"]
    )
    report = period_report(
        spark, period, keep_fulfilled(facts), spend, paid_orders, hotel_verticals
    )
    return report.orderBy("row_no").drop("row_no")


def legacy_actuals_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build the actuals report with the legacy date filters to reproduce historical figures."""
    shop = ShopDataset(spark, input_dir)
    amounts = [
        order_amounts(
            shop.attributed().filter(
                is_in_legacy_period(period, shop.verticals.values())
            )
        ),
        ledger_amounts(legacy_spend(shop.spend_ledger(), shop.channel_map(), period)),
        paid_search_amounts(
            shop.paid_orders().filter(in_period("report_date", period))
        ),
    ]
    return assemble_report(create_lines_df(spark, REPORT_LINES), amounts).orderBy(
        "row_no"
    )


def current_actuals_report(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build the actuals report from each order's latest delivery to avoid double counting."""
    shop = ShopDataset(spark, input_dir)
    details = ["export_date"]
    facts, spend, paid_orders = shop.report_sources(details=details)
    period_facts = filter_period(facts, period).drop(
        "tag", "discount_code", "utm_campaign", "order_time"
    )
    latest_facts = filter_latest_deliveries(
        materialize(period_facts, "period-facts"), shop.facts(details=details)
    )
    return period_report(spark, period, latest_facts, spend, paid_orders).orderBy(
        "row_no"
    )


def monthly_report_backfill(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    period: Period = HISTORY_PERIOD,
    resume: bool = False,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill ``report_history`` with the actuals for each full month of the period.

    Rerunning a month overwrites only that month's partition.

    Args:
        resume: Skip months already in the history, e.g. after an interrupted run.
        months_per_pass: Number of months per input scan. Each batch is committed atomically, so
            smaller batches need more scans but lose less work if the run is interrupted.
    """
    require_at_least(1, months_per_pass=months_per_pass)
    history = VersionedTable(spark, f"{output_folder(spark, output)}/report_history")
    completed_months = history.partitions if resume else set()
    pending_months = [
        month for month in period.months() if month.isoformat() not in completed_months
    ]
    sources = ShopDataset(spark, input_dir).report_sources()
    for offset in range(0, len(pending_months), months_per_pass):
        reports = monthly_reports(
            *sources, pending_months[offset : offset + months_per_pass]
        )
        history.replace_partitions(reports.drop("row_no"), "month_start")
    return history.read()
