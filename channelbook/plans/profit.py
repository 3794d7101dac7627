"""Jobs that compare marketing spend with order revenue and margin."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from channelbook.functions.numbers import ratio
from channelbook.models import budget
from channelbook.operators import profit
from channelbook.operators.facts import filter_period
from channelbook.operators.planning import LINE_KEYS
from channelbook.operators.report import period_report
from channelbook.plans.shop import ShopDataset
from channelbook.session import run_concurrently
from channelbook.settings.periods import (
    HISTORY_PERIOD,
    REPORT_PERIOD,
    Period,
    month_end,
)
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import materialize, write_report, write_table


def channel_profit(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write revenue and margin after marketing spend by vertical and channel to ``profit.csv``.

    All of an order's accounting entries are included, regardless of posting date. Orders in the
    period with no entries are written to ``orders_without_entries``.
    """
    shop = ShopDataset(spark, input_dir)
    output_dir = output_folder(spark, output)
    facts, spend, paid_orders = shop.report_sources()
    orders = profit.join_order_values(filter_period(facts, period), shop.order_values())
    orders = materialize(orders, "valued-orders")
    profit_report = profit.channel_profit(
        period_report(spark, period, facts, spend, paid_orders), orders
    )
    unmatched_orders = profit.orders_without_entries(orders)
    result, _ = run_concurrently(
        spark,
        partial(write_report, profit_report, f"{output_dir}/profit.csv", LINE_KEYS),
        partial(
            write_table,
            unmatched_orders,
            f"{output_dir}/orders_without_entries.parquet",
        ),
    )
    return result


def customer_payback(
    spark: SparkSession, input_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Track cumulative margin against acquisition cost by month for each channel's cohorts."""
    shop = ShopDataset(spark, input_dir)
    sources = run_concurrently(spark, shop.purchases, shop.order_values, shop.spend)
    return profit.customer_payback(*sources, period)


def draft_budget_by_margin(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    max_move: float = 0.25,
) -> DataFrame:
    """Allocate the draft budget for the month after the period to maximize expected margin.

    Unlike ``budget_reallocation``, weights each line's orders by their mean margin in the period.

    Args:
        max_move: Maximum fraction by which a line's budget may change.
    """
    shop = ShopDataset(spark, input_dir)
    next_month = month_end(period.end) + timedelta(days=1)
    facts, spend, paid_orders = shop.report_sources()
    orders = profit.join_order_values(filter_period(facts, period), shop.order_values())
    profit_report = profit.channel_profit(
        period_report(spark, period, facts, spend, paid_orders), orders
    )
    margins = profit_report.selectExpr(
        *LINE_KEYS, f"{ratio('margin', 'orders')} AS margin_per_order"
    )
    budgets = budget.get_current_budgets(shop.draft_plan(), next_month).join(
        margins, LINE_KEYS, "left"
    )
    curves = budget.fit_response_curves(
        budget.aggregate_weekly_performance(facts, spend, paid_orders, period)
    )
    return budget.reallocate_budgets(
        budgets, curves, next_month, max_move, worth="margin_per_order"
    )
