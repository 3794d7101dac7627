"""Planning steps downstream of the actuals report: adjustments, forecast allocation and targets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from channelbook.functions.dates import in_period
from channelbook.functions.numbers import fill_zero, ratio, safe_ratio, sum_or_zero
from channelbook.functions.sql import literal, is_in
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.report import (
    IS_TOTAL,
    add_ratios,
    matches_lines,
    total_line_value,
)
from channelbook.settings.layout import (
    NON_PERFORMANCE_CHANNELS,
    PERFORMANCE_CHANNELS,
    SELLING_LINES,
)
from channelbook.settings.periods import Period

LINE_KEYS = ["vertical", "channel"]
_TARGET_COLUMNS = ("plan_spend", "plan_orders", "plan_tickets")
_ACTUAL_COLUMNS = ("bdg", "orders", "tickets")


def compute_deduplication_adjustment(report: DataFrame) -> DataFrame:
    """Compute total orders minus the sum of channel orders for each vertical with orders."""
    order_counts = aggregate(
        report.filter("orders IS NOT NULL"),
        ["vertical"],
        channel_orders=f"sum(IF({IS_TOTAL}, 0, orders))",
        total_orders=f"sum(IF({IS_TOTAL}, orders, 0))",
    )
    adjustment = "total_orders - channel_orders"
    return with_columns(
        order_counts, orders=adjustment, os=safe_ratio(adjustment, "total_orders")
    )


def spend_by_channel_class(report: DataFrame) -> DataFrame:
    """Aggregate each vertical's spend into performance and non-performance channel classes."""
    classified = with_columns(
        report,
        channel_class=f"IF({is_in('channel', PERFORMANCE_CHANNELS)}, "
        "'performance', 'non_performance')",
        all_spend=total_line_value("bdg"),
    ).filter(is_in("channel", PERFORMANCE_CHANNELS + NON_PERFORMANCE_CHANNELS))
    spend_expr = sum_or_zero("bdg")
    return aggregate(
        classified,
        ["vertical", "channel_class"],
        bdg=spend_expr,
        spend_share=safe_ratio(spend_expr, "max(all_spend)"),
    )


def adjust_totals(
    report: DataFrame, external_sales: DataFrame, period: Period
) -> DataFrame:
    """Add sales missing from the exports to the totals and recompute the ratios."""
    adjustments = aggregate(
        external_sales.filter(in_period("report_date", period)),
        ["vertical"],
        extra_orders="sum(extra_orders)",
        extra_tickets="sum(extra_tickets)",
    )
    adjusted = with_columns(
        report.join(adjustments, "vertical", "left"),
        orders=f"orders + IF({IS_TOTAL}, {fill_zero('extra_orders')}, 0)",
        tickets=f"tickets + IF({IS_TOTAL}, {fill_zero('extra_tickets')}, 0)",
    )
    return add_ratios(adjusted)


def share_weights(plan: DataFrame, month: date) -> DataFrame:
    """Return each line's manually estimated share of sales for the given month."""
    monthly_plan = plan.filter(f"month_start = {literal(month.replace(day=1))}")
    return aggregate(monthly_plan, LINE_KEYS, share_weight="max(share_weight)")


def allocate_forecast(
    report: DataFrame,
    projection: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = (),
    output_columns: Sequence[str] = ("share", "weight"),
) -> DataFrame:
    """Allocate each vertical's projected ``total`` across its selling lines.

    A line's weight is its share of units sold to date, unless manually overridden. Weights are
    normalized so that the allocations always sum to the total.

    Args:
        keys: Columns that identify the period in all three DataFrames.
        output_columns: The columns to select before ``forecast_tickets``.
    """
    vertical_window = window_clause([*keys, "vertical"])
    units_sold = fill_zero("tickets")
    lines = (
        report.filter(matches_lines(SELLING_LINES))
        .join(weights, [*keys, *LINE_KEYS], "left")
        .join(
            projection.select(*keys, "vertical", "total"), [*keys, "vertical"], "left"
        )
    )
    shares = with_columns(
        lines, share=safe_ratio(units_sold, f"sum({units_sold}) {vertical_window}")
    )
    return with_columns(shares, weight="coalesce(share_weight, share)").selectExpr(
        *keys,
        *LINE_KEYS,
        *output_columns,
        f"{ratio('total * weight', f'sum(weight) {vertical_window}')} AS forecast_tickets",
    )


def plan_targets(plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum plan targets by ``keys``. Rows with the same keys are increments, not duplicates."""
    return aggregate(plan, keys, **{name: f"sum({name})" for name in _TARGET_COLUMNS})


def plan_actual_forecast(
    plan: DataFrame, report: DataFrame, allocation: DataFrame, period: Period
) -> DataFrame:
    """Compare plan, actuals and forecast for every line in either the plan or the report."""
    period_plan = plan.filter(in_period("month_start", period)).dropna(subset=LINE_KEYS)
    union_inputs = [
        period_plan.select(*LINE_KEYS, *_TARGET_COLUMNS),
        report.filter(f"NOT {IS_TOTAL}").select(*LINE_KEYS, *_ACTUAL_COLUMNS),
        allocation.select(*LINE_KEYS, "forecast_tickets"),
    ]
    agg_exprs = {
        name: f"sum({name})"
        for name in (*_TARGET_COLUMNS, *_ACTUAL_COLUMNS, "forecast_tickets")
    }
    return with_columns(
        aggregate(union_by_name(union_inputs), LINE_KEYS, **agg_exprs),
        spend_used=ratio("bdg", "plan_spend"),
        expected_attainment=ratio("forecast_tickets", "plan_tickets"),
    )
