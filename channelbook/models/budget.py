"""Reallocate budget to the lines with the highest marginal orders per unit of spend.

The response curve ``orders = scale * spend ** elasticity`` is fitted to each performance line's
weekly history. Orders are valued equally unless weighted by margin. The curves are only reliable
near observed spend levels, so each line's change from its plan is capped.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.functions.numbers import ratio
from channelbook.functions.sql import literal
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    union_by_name,
)
from channelbook.operators.planning import LINE_KEYS, plan_targets
from channelbook.operators.report import matches_lines, period_amounts
from channelbook.settings.layout import PERFORMANCE_LINES, SPENDING_LINES
from channelbook.settings.periods import WEEK, Period, month_end

# The elasticity prior, and the range that estimates are clipped to. Values below 1 give diminishing
# returns. Voucher spend is driven by orders, so its raw slope overstates the response.
PRIOR_ELASTICITY = 0.5
PRIOR_VARIANCE = 0.04
ELASTICITY_RANGE = (0.1, 0.9)

_BISECTION_ITERATIONS = 100

# Floor on the value of unprofitable orders; their lines are the first to lose budget.
_MIN_ORDER_VALUE = 1e-9


def aggregate_weekly_performance(
    facts: DataFrame, spend: DataFrame, paid_orders: DataFrame, period: Period
) -> DataFrame:
    """Sum spend and orders per performance line and full week, counting back from the period end."""

    def weeks_before_end(date_column: str) -> str:
        return f"datediff({literal(period.end)}, {date_column}) DIV {WEEK}"

    amounts = period_amounts(period, facts, spend, paid_orders, week=weeks_before_end)
    full_weeks = union_by_name(amounts).where(
        f"week < {period.days // WEEK} AND {matches_lines(PERFORMANCE_LINES)}"
    )
    return aggregate(
        full_weeks, [*LINE_KEYS, "week"], bdg="double(sum(bdg))", orders="sum(orders)"
    )


def fit_response_curves(weekly: DataFrame) -> DataFrame:
    """Fit each line's ``elasticity``, anchoring its curve at ``daily_spend`` and ``daily_orders``.

    Elasticity is the precision-weighted mean of the prior and the slope of log orders on log spend.
    """
    regr_args = "ln(orders), ln(bdg)"
    residual_ss = f"greatest(regr_syy({regr_args}) * (1 - regr_r2({regr_args})), 0)"
    slopes = aggregate(
        weekly.where("bdg > 0 AND orders > 0"),
        LINE_KEYS,
        daily_spend=f"avg(bdg) / {WEEK}",
        daily_orders=f"avg(orders) / {WEEK}",
        slope=f"regr_slope({regr_args})",
        variance=ratio(residual_ss, f"(count(*) - 2) * regr_sxx({regr_args})"),
    )
    slope_weight = f"{PRIOR_VARIANCE} / ({PRIOR_VARIANCE} + variance)"
    estimate = f"{PRIOR_ELASTICITY} + coalesce({slope_weight} * (slope - {PRIOR_ELASTICITY}), 0)"
    low, high = ELASTICITY_RANGE
    return slopes.selectExpr(
        *LINE_KEYS,
        "daily_spend",
        "daily_orders",
        f"least(greatest({estimate}, {low}), {high}) AS elasticity",
    )


def get_current_budgets(plan: DataFrame, month: date) -> DataFrame:
    """Return the month's ``planned_spend`` per line, falling back to the latest earlier plan."""
    plan_to_date = plan.where(
        f"month_start <= {literal(month)} AND {matches_lines(SPENDING_LINES)}"
    )
    budgets = plan_targets(plan_to_date, [*LINE_KEYS, "month_start"]).where(
        "plan_spend > 0"
    )
    with_latest_month = with_columns(
        budgets, latest=f"max(month_start) {window_clause(['vertical'])}"
    )
    return with_latest_month.where("month_start = latest").selectExpr(
        f"{literal(month)} AS month_start", *LINE_KEYS, "plan_spend AS planned_spend"
    )


def reallocate_budgets(
    budgets: DataFrame,
    curves: DataFrame,
    month: date,
    max_move: float,
    worth: str = "1D",
) -> DataFrame:
    """Reallocate the same total budget to maximize expected orders weighted by ``worth``.

    Lines without a curve keep their budget; the others change by at most the fraction ``max_move``.
    """
    if not 0 <= max_move < 1:
        raise InputError(f"max_move must be at least 0 and below 1, not {max_move}")
    days = month_end(month).day
    lines = budgets.join(curves, LINE_KEYS, "left").selectExpr(
        *budgets.columns,
        "planned_spend AS proposed_spend",
        "elasticity",
        f"daily_orders * {days} / pow(daily_spend * {days}, elasticity) AS scale",
        f"greatest({worth}, {literal(_MIN_ORDER_VALUE)}) AS worth",
    )

    def optimize_allocation(pdf: pd.DataFrame) -> pd.DataFrame:
        adjustable = pdf[pdf["elasticity"].notna()]
        if len(adjustable):
            pdf.loc[adjustable.index, "proposed_spend"] = _equalize_marginal_returns(
                adjustable, max_move
            )
        return pdf.sort_values(LINE_KEYS)

    proposed = lines.groupBy("month_start").applyInPandas(
        optimize_allocation, lines.schema
    )
    return proposed.selectExpr(
        "* EXCEPT (scale, worth)",
        "scale * pow(planned_spend, elasticity) AS orders_as_planned",
        "scale * pow(proposed_spend, elasticity) AS orders_as_proposed",
    )


def _equalize_marginal_returns(lines: pd.DataFrame, max_move: float) -> np.ndarray:
    """Find the optimal spend per line by bisecting on the log marginal return.

    At the optimum, all lines strictly within their bounds have the same marginal return.
    """
    planned, elasticity, scale = (
        lines[["planned_spend", "elasticity", "scale"]].to_numpy().T
    )
    log_bounds = np.log(planned * (1 - max_move)), np.log(planned * (1 + max_move))
    intercept = np.log(lines["worth"].to_numpy() * scale * elasticity)
    log_marginal_returns = intercept - (1 - elasticity) * np.array(log_bounds)
    low = log_marginal_returns.min()
    high = log_marginal_returns.max()
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        spend = np.exp(np.clip((intercept - mid) / (1 - elasticity), *log_bounds))
        low, high = (mid, high) if spend.sum() > planned.sum() else (low, mid)
    return spend
