"""Backtesting of month-end forecasts against actual sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from channelbook.forecasting.model import fit_model, predictions
from channelbook.forecasting.series import MARKET_KEYS, MIN_DATES
from channelbook.functions.numbers import array_sum, ratio
from channelbook.functions.sql import array_of
from channelbook.operators.frames import aggregate, with_columns
from channelbook.settings.periods import WEEK


def backtest(
    packed_df: DataFrame, cutoffs: Sequence[date], keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Fit on sales up to each cutoff and evaluate the forecast for the rest of that month.

    ``mae`` is the daily mean absolute error. ``naive_mae`` is the same metric for a seasonal naive
    baseline that repeats the last week. A series is only evaluated on months that end before its
    first gap.
    """
    contiguous_days = (
        "size(filter(days, (day, n) -> datediff(day.sale_date, first_date) = n))"
    )
    folds_df = with_columns(
        with_columns(
            with_columns(packed_df, unbroken=contiguous_days),
            cutoff=f"explode({array_of(cutoffs)})",
        ),
        known="datediff(cutoff, first_date) + 1",
        horizon="datediff(last_day(cutoff), cutoff)",
    ).filter(f"known >= {MIN_DATES} AND horizon > 0 AND known + horizon <= unbroken")
    predictions_df = with_columns(
        folds_df.withColumn("model", fit_model("slice(days.y, 1, known)")),
        sold="slice(days.y, known + 1, horizon)",
        last_week=f"slice(days.y, known - {WEEK - 1}, {WEEK})",
        predicted=predictions("horizon"),
    )

    def mean_absolute_error(y_pred: str) -> str:
        return array_sum(f"transform(sold, (y, n) -> abs(y - {y_pred}))") + " / horizon"

    return predictions_df.selectExpr(
        *keys,
        "cutoff",
        f"{array_sum('sold')} AS actual",
        f"{array_sum('predicted')} AS forecast",
        f"{mean_absolute_error('predicted[n]')} AS mae",
        f"{mean_absolute_error(f'last_week[n % {WEEK}]')} AS naive_mae",
    )


def summarize_backtest(backtest_df: DataFrame) -> DataFrame:
    """Aggregate forecast accuracy by vertical and cutoff.

    ``bias`` and ``wape`` are the summed signed and absolute errors of the market totals as a
    fraction of actual sales. ``relative_mae`` is below 1 when the model outperforms the seasonal
    naive baseline.
    """
    return aggregate(
        backtest_df,
        ["vertical", "cutoff"],
        markets="count(*)",
        bias=ratio("sum(forecast - actual)", "sum(actual)"),
        wape=ratio("sum(abs(forecast - actual))", "sum(actual)"),
        relative_mae=ratio("sum(mae)", "sum(naive_mae)"),
    )
