"""Point-in-time month-end forecasts for each sales channel.

All as-of dates share one scan of each input. Sales are aggregated by day before being exploded
across the applicable as-of dates.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from channelbook.forecasting.projection import project_period_total
from channelbook.forecasting.series import build_daily_series, pack_series
from channelbook.functions.dates import month_start
from channelbook.functions.numbers import ratio
from channelbook.functions.sql import array_of
from channelbook.operators.frames import aggregate, with_columns
from channelbook.operators.planning import LINE_KEYS, allocate_forecast
from channelbook.operators.report import (
    assemble_report,
    create_lines_df,
    period_amounts,
)
from channelbook.settings.layout import REPORT_LINES
from channelbook.settings.periods import Period
from channelbook.settings.verticals import Vertical


def _explode_as_of_dates(as_of_dates: Sequence[date], condition: str) -> str:
    return f"explode(filter({array_of(as_of_dates)}, as_of -> {condition}))"


def month_to_date_reports(
    facts: DataFrame,
    spend: DataFrame,
    paid_orders: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Build the month-to-date actuals report for each ``as_of`` date."""

    def explode_as_of(day: str) -> str:
        return _explode_as_of_dates(
            as_of_dates, f"{day} BETWEEN {month_start('as_of')} AND as_of"
        )

    period = Period(min(as_of_dates).replace(day=1), max(as_of_dates))
    amounts = period_amounts(period, facts, spend, paid_orders, as_of=explode_as_of)
    grid = with_columns(
        create_lines_df(facts.sparkSession, REPORT_LINES),
        as_of=f"explode({array_of(as_of_dates)})",
    )
    return assemble_report(grid, amounts, ["as_of"])


def month_end_totals(
    sales: DataFrame, as_of_dates: Sequence[date], verticals: Collection[Vertical]
) -> DataFrame:
    """Project each vertical's month-end units from sales up to each ``as_of`` date."""
    series = build_daily_series(sales, verticals, ["vertical"])
    history = with_columns(
        series, as_of=_explode_as_of_dates(as_of_dates, "sale_date <= as_of")
    )
    packed = pack_series(history, ["as_of", "vertical"])
    days_remaining = "datediff(last_day(as_of), as_of)"
    return project_period_total(packed, month_start("as_of"), days_remaining, verticals)


def month_end_outlook(
    reports: DataFrame, totals: DataFrame, plan: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Project each sales line's units, spend at its month-to-date unit cost, and budget overrun."""
    targets = aggregate(
        with_columns(
            plan,
            as_of=_explode_as_of_dates(
                as_of_dates, f"{month_start('as_of')} = month_start"
            ),
        ),
        ["as_of", *LINE_KEYS],
        share_weight="max(share_weight)",
        plan_spend="sum(plan_spend)",
    )
    allocated = allocate_forecast(
        reports, totals, targets, ["as_of"], ["bdg", "tickets", "plan_spend"]
    )
    return with_columns(
        allocated, forecast_bdg=f"forecast_tickets * {ratio('bdg', 'tickets')}"
    ).selectExpr(
        *(
            "as_of",
            *LINE_KEYS,
            "bdg",
            "tickets",
            "forecast_tickets",
            "forecast_bdg",
            "plan_spend",
        ),
        "forecast_bdg - plan_spend AS overrun",
    )
