"""Estimate orders per unit of spend for each ledger channel, using ridge regression per vertical.

The coefficients describe associations in observed spend and do not establish causation.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from channelbook.forecasting.series import daily_sales
from channelbook.functions.dates import period_dates
from channelbook.functions.numbers import sum_or_zero
from channelbook.functions.sql import literal, is_in
from channelbook.operators.facts import filter_period
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.spend import filter_spend_by_period
from channelbook.settings.layout import LEDGER_CHANNELS
from channelbook.settings.periods import WEEK, Period
from channelbook.settings.verticals import VERTICALS
from channelbook.sources.readers import create_constant_table

_MILLION = 1e6
_RESULT_SCHEMA = "vertical string, channel_type string, spend double, orders_per_million double, r2 double"


def daily_orders_and_spend(
    facts: DataFrame, spend: DataFrame, period: Period
) -> DataFrame:
    """Return ``orders`` and the cost per ledger channel for every vertical and day in the period."""
    verticals = create_constant_table(facts.sparkSession, ["vertical"], zip(VERTICALS))
    costs = filter_spend_by_period(spend, period).where(is_in("vertical", VERTICALS))
    dfs = [
        with_columns(verticals, day=f"explode({period_dates(period)})"),
        daily_sales(filter_period(facts, period)).withColumnRenamed(
            "order_date", "day"
        ),
        costs.withColumnRenamed("spend_date", "day"),
    ]
    cost_by_channel = {
        name: "double("
        + sum_or_zero(f"IF(channel_type = {literal(name)}, cost, NULL)")
        + ")"
        for name in LEDGER_CHANNELS
    }
    return aggregate(
        union_by_name(dfs),
        ["vertical", "day"],
        orders=sum_or_zero("orders"),
        **cost_by_channel,
    )


def fit_spend_response(daily: DataFrame) -> DataFrame:
    """Regress daily orders on each channel's cost, a time trend and the weekday.

    Each vertical is already aggregated to one row per day, so its fit is a small least-squares problem.
    """
    return daily.groupBy("vertical").applyInPandas(_fit_vertical, _RESULT_SCHEMA)


def _fit_vertical(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    orders = days["orders"].to_numpy(float)
    costs = days[list(LEDGER_CHANNELS)].to_numpy(float)
    day_index = np.arange(len(days))
    n_channels = len(LEDGER_CHANNELS)

    # Standardize costs so every channel has a ridge penalty of 1. A constant cost becomes all zeros.
    scale = np.where(np.ptp(costs, axis=0) > 0, costs.std(axis=0), np.inf)
    design = np.column_stack(
        [
            (costs - costs.mean(axis=0)) / scale,
            day_index / len(days),
            np.eye(WEEK)[day_index % WEEK],
        ]
    )
    augmented_design = np.vstack([design, np.eye(n_channels, design.shape[1])])
    coefficients = np.linalg.lstsq(
        augmented_design, np.pad(orders, (0, n_channels)), rcond=None
    )[0]

    residual_ss = np.sum((orders - design @ coefficients) ** 2)
    total_ss = np.sum((orders - orders.mean()) ** 2)
    return pd.DataFrame(
        {
            "vertical": days["vertical"].iloc[0],
            "channel_type": LEDGER_CHANNELS,
            "spend": costs.sum(axis=0).round(2),
            "orders_per_million": coefficients[:n_channels] / scale * _MILLION,
            "r2": 1 - residual_ss / total_ss if total_ss else None,
        }
    )
