"""The actuals report: spend, orders, units and unit costs for each vertical and channel.

Orders, the ledger and the ad platform each contribute amounts to report lines. The amounts are
summed in one aggregation, so window functions only process a fixed set of about 100 rows per period.

Columns: ``bdg`` is spend, ``tickets`` units sold, ``cpo`` and ``cpt`` cost per order and per
unit, and ``os`` the share of the vertical's orders.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.functions.dates import in_period, month_start
from channelbook.functions.numbers import fill_zero, ratio, safe_ratio
from channelbook.functions.sql import any_of, array_of, literal, is_in
from channelbook.operators.facts import filter_period
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.measures import pre_aggregate_with_total
from channelbook.operators.spend import filter_spend_by_period
from channelbook.settings.layout import (
    REPORT_BLOCKS,
    LEDGER_CHANNELS,
    REPORT_LINES,
    ORGANIC_LINE,
    TOTAL,
    ReportLine,
)
from channelbook.settings.periods import Period
from channelbook.settings.verticals import ORGANIC, PAID_SEARCH, VERTICALS
from channelbook.sources.readers import create_constant_table

MEASURES = ("bdg", "orders", "tickets", "cpo", "cpt", "os")
IS_TOTAL = f"channel = {literal(TOTAL)}"


def create_lines_df(spark: SparkSession, lines: Iterable[ReportLine]) -> DataFrame:
    """Create a DataFrame with one row per report line."""
    return create_constant_table(spark, ReportLine._fields, lines)


def matches_lines(lines: Iterable[ReportLine], channel_column: str = "channel") -> str:
    """Build a SQL predicate that matches the vertical and channel of any of the given lines."""
    channels_by_vertical: dict[str, list[str]] = {}
    for line in lines:
        channels_by_vertical.setdefault(line.vertical, []).append(line.channel)
    return any_of(
        f"vertical = {literal(vertical)} AND {is_in(channel_column, channels)}"
        for vertical, channels in channels_by_vertical.items()
    )


def order_amounts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate attributed facts into amounts for each label's line and the total line.

    Labels without a line, such as hotel guarantees, only count toward total orders and units.
    """
    return pre_aggregate_with_total(facts, keys, TOTAL).selectExpr(
        *keys,
        "vertical",
        f"IF(label = {literal(ORGANIC)}, {literal(ORGANIC_LINE)}, label) AS channel",
        "voucher_spend AS bdg",
        "orders",
        "units AS tickets",
        "paid_orders AS sample_orders",
        "paid_units AS sample_tickets",
    )


def ledger_amounts(spend: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map cleaned spend to report line amounts by channel type."""
    reported = spend.filter(is_in("channel_type", LEDGER_CHANNELS))
    return reported.selectExpr(
        *keys, "vertical", "channel_type AS channel", "cost AS bdg"
    )


def paid_search_amounts(paid_orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map ad platform order counts to paid search. The orders also count in their labels' lines."""
    return paid_orders.filter(is_in("vertical", VERTICALS)).selectExpr(
        *keys, "vertical", f"{literal(PAID_SEARCH)} AS channel", "paid_orders AS orders"
    )


def period_amounts(
    period: Period,
    facts: DataFrame | None,
    spend: DataFrame | None,
    paid_orders: DataFrame | None,
    **key_funcs: Callable[[str], str],
) -> list[DataFrame]:
    """Return the period's report line amounts, as one DataFrame per source provided.

    Args:
        key_funcs: Grouping columns within the period, such as a month. Each is a function that
            takes a date column name and returns a SQL expression.
    """

    def add_keys(df: DataFrame, date_column: str) -> tuple[DataFrame, list[str]]:
        return with_columns(
            df, **{name: func(date_column) for name, func in key_funcs.items()}
        ), list(key_funcs)

    amounts = []
    if facts is not None:
        amounts.append(
            order_amounts(*add_keys(filter_period(facts, period), "order_date"))
        )
    if spend is not None:
        amounts.append(
            ledger_amounts(
                *add_keys(filter_spend_by_period(spend, period), "spend_date")
            )
        )
    if paid_orders is not None:
        period_paid_orders = paid_orders.filter(in_period("report_date", period))
        amounts.append(
            paid_search_amounts(*add_keys(period_paid_orders, "report_date"))
        )
    return amounts


def fill_report_grid(
    lines: DataFrame, amounts: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Sum amounts by report line, zero-filling empty lines and dropping unmatched amounts.

    The lines are unioned in as zero-valued rows to avoid a join. The layout fixes their count, so
    they fit in one partition and downstream window functions need no shuffle.
    """
    sum_columns = ("bdg", "orders", "tickets", "sample_orders", "sample_tickets")
    zero_rows = with_columns(lines, **dict.fromkeys(sum_columns, "0L"))
    grid = aggregate(
        union_by_name([zero_rows, *amounts]),
        [*keys, "vertical", "channel"],
        **{name: f"max({name})" for name in ("row_no", "shows_spend", "shows_sales")},
        **{name: f"sum({name})" for name in sum_columns},
    )
    return grid.filter("row_no IS NOT NULL").coalesce(1)


def mask_hidden_cells(grid: DataFrame) -> DataFrame:
    """Set cells hidden by the layout to null."""
    return with_columns(
        grid,
        bdg="IF(shows_spend, bdg, NULL)",
        orders="IF(shows_sales, orders, NULL)",
        tickets="IF(shows_sales, double(tickets), NULL)",
    )


def total_line_value(column: str, keys: Sequence[str] = ()) -> str:
    """Build a window expression for the value of ``column`` on the vertical's total line."""
    return f"max(IF({IS_TOTAL}, {column}, NULL)) {window_clause([*keys, 'vertical'])}"


def _block_has(setting: str) -> str:
    return is_in(
        "vertical",
        [block.vertical for block in REPORT_BLOCKS if getattr(block, setting)],
    )


def add_total_spend(grid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Set each total line's spend to the sum of its vertical's visible channel spend."""
    total_spend = f"sum(IF({IS_TOTAL}, NULL, bdg)) {window_clause([*keys, 'vertical'])}"
    return with_columns(grid, bdg=f"IF({IS_TOTAL}, {total_spend}, bdg)")


def estimate_paid_units(grid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Estimate paid-search units from average order size, as the platform only reports orders."""
    avg_order_size = (
        f"IF({_block_has('paid_units_from_sample')}, "
        f"{ratio('sample_tickets', 'sample_orders')}, {ratio('tickets', 'orders')})"
    )
    estimate = f"orders * {total_line_value(avg_order_size, keys)}"
    paid_units = (
        f"IF({_block_has('unknown_units_are_zero')}, {fill_zero(estimate)}, {estimate})"
    )
    return with_columns(
        grid, tickets=f"IF(channel = {literal(PAID_SEARCH)}, {paid_units}, tickets)"
    )


def add_ratios(grid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add cost per order, cost per unit and order share, and select the final report columns."""
    offline_spend = (
        f"sum(IF(channel = 'offline', bdg, NULL)) {window_clause([*keys, 'vertical'])}"
    )
    cost = f"bdg - IF({IS_TOTAL} AND {_block_has('online_unit_costs')}, {offline_spend}, 0)"
    return with_columns(
        grid, cost=cost, all_orders=total_line_value("orders", keys)
    ).selectExpr(
        *keys,
        "row_no",
        "vertical",
        "channel",
        "double(bdg) AS bdg",
        "orders",
        "tickets",
        f"{safe_ratio('cost', 'orders')} AS cpo",
        f"{safe_ratio('cost', 'tickets')} AS cpt",
        f"{safe_ratio('orders', 'all_orders')} AS os",
    )


def assemble_report(
    lines: DataFrame, amounts: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Build the report for the given lines, grouped by ``keys``."""
    grid = mask_hidden_cells(fill_report_grid(lines, amounts, keys))
    return add_ratios(estimate_paid_units(add_total_spend(grid, keys), keys), keys)


def period_report(
    spark: SparkSession,
    period: Period,
    facts: DataFrame | None = None,
    spend: DataFrame | None = None,
    paid_orders: DataFrame | None = None,
    verticals: Collection[str] = (),
) -> DataFrame:
    """Build one period's report for ``verticals`` (default: all), skipping omitted sources."""
    amounts = period_amounts(period, facts, spend, paid_orders)
    if verticals:
        amounts = [source.filter(is_in("vertical", verticals)) for source in amounts]
    lines = [
        line for line in REPORT_LINES if not verticals or line.vertical in verticals
    ]
    return assemble_report(create_lines_df(spark, lines), amounts)


def monthly_reports(
    facts: DataFrame, spend: DataFrame, paid_orders: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Build a report for each month in a single scan, keyed by ``month_start``."""
    period = Period.whole_months(min(months), max(months))
    amounts = period_amounts(period, facts, spend, paid_orders, month_start=month_start)
    lines = create_lines_df(facts.sparkSession, REPORT_LINES)
    grid = with_columns(lines, month_start=f"explode({array_of(months)})")
    return assemble_report(grid, amounts, ["month_start"])
