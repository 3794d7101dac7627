"""Channel measures over time: monthly trends, rolling windows and budget pacing."""

from pyspark.sql import DataFrame

from channelbook.errors import require_at_least
from channelbook.functions.dates import (
    date_range,
    period_dates,
    format_year_month,
    month_start,
)
from channelbook.functions.numbers import fill_zero, ratio, safe_ratio
from channelbook.functions.sql import literal, is_in
from channelbook.operators.facts import filter_period
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.measures import (
    MEASURE_AGGREGATES,
    VOUCHER_COST,
    mark_voucher_spend,
    pre_aggregate_with_total,
    pre_aggregate_measures,
)
from channelbook.operators.planning import LINE_KEYS, plan_targets
from channelbook.operators.report import (
    fill_report_grid,
    matches_lines,
    ledger_amounts,
    create_lines_df,
    period_amounts,
)
from channelbook.operators.spend import filter_spend_by_period
from channelbook.settings.layout import (
    PERFORMANCE_LINES,
    SPENDING_LINES,
    VOUCHER_CHANNELS,
)
from channelbook.settings.periods import Period

# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "all"


def channel_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of orders, units and voucher spend over vertical, label and month.

    Only the month rollup duplicates fact rows. Label subtotals come from each order's bitmask, and
    vertical subtotals are additive because verticals share no orders.
    """
    dated_facts = facts.filter("order_date IS NOT NULL")
    exploded = with_columns(
        dated_facts, month=f"explode(array({month_start('order_date')}, NULL))"
    )
    pre_aggregated = with_columns(
        pre_aggregate_with_total(exploded, ["month"], ALL),
        vertical=f"explode(array(vertical, {literal(ALL)}))",
        order_month=f"coalesce({format_year_month('month')}, {literal(ALL)})",
    )
    cube = aggregate(
        pre_aggregated, ["vertical", "label", "order_month"], **MEASURE_AGGREGATES
    )
    return with_columns(cube, voucher_spend="double(voucher_spend)")


def rolling_cost_per_order(
    facts: DataFrame,
    spend: DataFrame,
    paid_orders: DataFrame,
    period: Period,
    window_days: int,
) -> DataFrame:
    """Compute trailing-window spend, orders and cost per order for each performance line and day.

    Each occurrence of an order or ticket voucher counts from its date until it leaves the window
    or occurs again. These intervals never overlap, so they are aggregated before being exploded
    into days, which avoids duplicating order rows for every window.
    """
    require_at_least(1, window_days=window_days)
    scan_period = period.widened(before=window_days - 1)
    vouchers = filter_period(facts, scan_period).filter(
        is_in("label", VOUCHER_CHANNELS)
    )
    occurrence_window = window_clause(
        ["vertical", "label", "order_id", "voucher_order", "voucher_amount"],
        "order_date",
    )
    occurrences = pre_aggregate_measures(vouchers, ["label", "order_date"]).selectExpr(
        "vertical",
        "label AS channel",
        "order_date AS day",
        "voucher_spend AS bdg",
        "orders",
        "IF(coalesce(order_id, voucher_order) IS NULL, NULL, "
        f"lead(order_date) {occurrence_window}) AS seen_again",
    )
    external_amounts = period_amounts(
        scan_period, None, spend, paid_orders, day=lambda date_column: date_column
    )
    intervals = aggregate(
        union_by_name([occurrences, *external_amounts]),
        [
            *LINE_KEYS,
            "day",
            f"date_sub(least(date_add(day, {window_days}), seen_again), 1) AS until",
        ],
        bdg="sum(bdg)",
        orders="sum(orders)",
    )
    amounts = intervals.selectExpr(
        *LINE_KEYS,
        "bdg",
        "orders",
        f"explode({date_range('day', 'until')}) AS end_date",
    )
    lines = create_lines_df(facts.sparkSession, PERFORMANCE_LINES)
    grid = fill_report_grid(
        with_columns(lines, end_date=f"explode({period_dates(period)})"),
        [amounts],
        ["end_date"],
    )
    return grid.selectExpr(
        *LINE_KEYS,
        "end_date",
        "double(bdg) AS bdg",
        "orders",
        f"{safe_ratio('bdg', 'orders')} AS cpo",
    )


def month_over_month(monthly_reports: DataFrame) -> DataFrame:
    """Decompose each performance line's monthly change in spend into volume and rate effects."""
    line_window = window_clause(LINE_KEYS, "month_start")
    lagged = monthly_reports.filter(matches_lines(PERFORMANCE_LINES)).selectExpr(
        *LINE_KEYS,
        "month_start",
        "bdg",
        "orders",
        f"lag(bdg) {line_window} AS prev_bdg",
        f"lag(orders) {line_window} AS prev_orders",
    )
    volume_effect = ratio("(orders - prev_orders) * prev_bdg", "prev_orders")
    return with_columns(
        lagged.filter("prev_orders IS NOT NULL"),
        volume_effect=volume_effect,
        rate_effect=f"bdg - prev_bdg - {volume_effect}",
    )


def voucher_spend_by_day(facts: DataFrame) -> DataFrame:
    """Return daily voucher amounts that sum to month-to-date spend.

    Each ticket voucher is counted once per month, on its earliest date.
    """
    vouchers = mark_voucher_spend(facts.filter(is_in("label", VOUCHER_CHANNELS)))
    dedup_scope = f"IF(ticket_row, {month_start('order_date')}, order_date) AS scope"
    return aggregate(
        vouchers,
        [
            "vertical",
            "label AS channel",
            dedup_scope,
            "voucher_order",
            "voucher_amount",
        ],
        day="min(order_date)",
        bdg=VOUCHER_COST,
    ).select(*LINE_KEYS, "day", "bdg")


def budget_pacing(facts: DataFrame, spend: DataFrame, plan: DataFrame) -> DataFrame:
    """Compare month-to-date spend with the prorated budget for each day of each budgeted month.

    Orders and the ledger are only scanned from the first to the last budgeted month.
    """
    spend_plan = plan.filter(
        f"day(month_start) = 1 AND {matches_lines(SPENDING_LINES)}"
    )
    budgets = plan_targets(spend_plan, [*LINE_KEYS, "month_start"]).filter(
        "plan_spend > 0"
    )
    first_month, last_month = budgets.selectExpr(
        "min(month_start)", "max(month_start)"
    ).first()
    if first_month is None:
        facts, spend = facts.limit(0), spend.limit(0)
    else:
        budget_period = Period.whole_months(first_month, last_month)
        facts = filter_period(facts, budget_period)
        spend = filter_spend_by_period(spend, budget_period)
    ledger_spend = ledger_amounts(spend.withColumnRenamed("spend_date", "day"), ["day"])
    daily_spend = aggregate(
        union_by_name([voucher_spend_by_day(facts), ledger_spend]),
        [*LINE_KEYS, "day AS as_of"],
        bdg="sum(bdg)",
    )
    date_spine = with_columns(
        budgets, as_of=f"explode({date_range('month_start', 'last_day(month_start)')})"
    )
    cumulative_spend = (
        f"sum({fill_zero('bdg')}) {window_clause([*LINE_KEYS, 'month_start'], 'as_of')}"
    )
    pacing = date_spine.join(daily_spend, [*LINE_KEYS, "as_of"], "left").selectExpr(
        *LINE_KEYS,
        "as_of",
        f"double({cumulative_spend}) AS spent",
        "plan_spend * day(as_of) / day(last_day(as_of)) AS budget_to_date",
    )
    return with_columns(pacing, pace=ratio("spent", "budget_to_date"))
