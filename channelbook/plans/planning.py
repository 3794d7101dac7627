"""Jobs that compare actuals and forecasts with the marketing plan."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import InputError
from channelbook.models import budget
from channelbook.operators import outlook, planning, trends
from channelbook.operators.report import MEASURES, period_report
from channelbook.plans import forecasts, reports
from channelbook.plans.shop import ShopDataset
from channelbook.session import run_concurrently
from channelbook.settings.periods import (
    FORECAST_HORIZON,
    OUTLOOK_DAYS,
    REPORT_PERIOD,
    Period,
    month_end,
)
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import write_report


def plan_actual_forecast(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    period: Period = REPORT_PERIOD,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Run actuals and forecast, and write them beside the plan as ``plan_actual_forecast.csv``.

    Sales after the period are left out of the forecast, as later orders are out of the actuals.
    The plan covers the months that start in the period or in the forecast days after it.
    """
    output_dir = output_folder(spark, output)
    forecast_kwargs = {"start": period.start, "end": period.end, "horizon": horizon}
    report, projection, plan = run_concurrently(
        spark,
        partial(reports.actuals_report, spark, input_dir, output_dir, period),
        partial(
            forecasts.forecast_report, spark, input_dir, output_dir, **forecast_kwargs
        ),
        ShopDataset(spark, input_dir).marketing_plan,
    )
    allocation = planning.allocate_forecast(
        report, projection, planning.share_weights(plan, period.end)
    )
    result = planning.plan_actual_forecast(
        plan, report, allocation, period.widened(after=horizon)
    )
    return write_report(
        result, f"{output_dir}/plan_actual_forecast.csv", planning.LINE_KEYS
    )


def allocate_forecast(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Allocate each vertical's projected total to channels by sales share or plan weights."""
    shop = ShopDataset(spark, input_dir)
    return planning.allocate_forecast(
        period_report(spark, period, shop.attributed(), paid_orders=shop.paid_orders()),
        shop.vertical_projections(period.start, horizon, end=period.end),
        planning.share_weights(shop.marketing_plan(), period.end),
    )


def month_end_outlook(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    as_of: Sequence[date] = OUTLOOK_DAYS,
) -> DataFrame:
    """Write each sales channel's projected month-end units, spend and overrun to ``outlook.csv``.

    Args:
        as_of: Cutoff dates to project from. Each projection ignores data dated after its cutoff.
    """
    if not (as_of_dates := sorted(set(as_of))):
        raise InputError("as_of needs at least one day")
    shop = ShopDataset(spark, input_dir)
    sources, sales, plan = run_concurrently(
        spark,
        shop.report_sources,
        partial(shop.sales_until, as_of_dates[-1]),
        shop.marketing_plan,
    )
    result = outlook.month_end_outlook(
        outlook.month_to_date_reports(*sources, as_of_dates),
        outlook.month_end_totals(sales, as_of_dates, shop.verticals.values()),
        plan,
        as_of_dates,
    )
    path = f"{output_folder(spark, output)}/outlook.csv"
    return write_report(result, path, ["as_of", *planning.LINE_KEYS])


def deduplicate_line(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute each vertical's deduplication adjustment for orders counted in multiple channels."""
    shop = ShopDataset(spark, input_dir)
    report = period_report(
        spark, period, shop.attributed(), paid_orders=shop.paid_orders()
    )
    return planning.compute_deduplication_adjustment(report)


def channel_classes(
    spark: SparkSession, input_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate each vertical's spend by performance and non-performance channel class."""
    shop = ShopDataset(spark, input_dir)
    return planning.spend_by_channel_class(
        period_report(spark, period, shop.attributed(), shop.spend())
    )


def adjust_totals(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    vertical: str = "int_flight",
) -> DataFrame:
    """Return a vertical's actuals with its telephone sales added to the total."""
    shop = ShopDataset(spark, input_dir)
    adjusted = planning.adjust_totals(
        shop.report(period, vertical), shop.telephone_sales(), period
    )
    return adjusted.orderBy("row_no").select("channel", *MEASURES)


def budget_pacing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare month-to-date spend with the plan for each day and planned report line."""
    shop = ShopDataset(spark, input_dir)
    return trends.budget_pacing(
        *run_concurrently(spark, shop.attributed, shop.spend, shop.marketing_plan)
    )


def budget_reallocation(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    max_move: float = 0.25,
) -> DataFrame:
    """Propose a budget allocation for the month after the period from each line's response curve.

    Args:
        max_move: Maximum fraction by which a line's budget may change.
    """
    shop = ShopDataset(spark, input_dir)
    next_month = month_end(period.end) + timedelta(days=1)
    curves = budget.fit_response_curves(
        budget.aggregate_weekly_performance(*shop.report_sources(), period)
    )
    budgets = budget.get_current_budgets(shop.marketing_plan(), next_month)
    return budget.reallocate_budgets(budgets, curves, next_month, max_move)
