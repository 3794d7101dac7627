"""Jobs that validate, decompose and forecast the daily sales series."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import InputError
from channelbook.forecasting import model, outliers, projection, series
from channelbook.forecasting.backtest import backtest, summarize_backtest
from channelbook.forecasting.projection import PROJECTION_COLUMNS
from channelbook.forecasting.series import MARKET_KEYS, pack_series
from channelbook.functions.sql import literal
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import (
    BACKTEST_PERIOD,
    FORECAST_HORIZON,
    HISTORY_PERIOD,
    REPORT_PERIOD,
    Period,
)
from channelbook.sources.folders import output_folder
from channelbook.sources.sinks import write_report

log = logging.getLogger(__name__)


def _load_market_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return pack_series(ShopDataset(spark, input_dir).market_series())


def forecast_report(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    start: date = REPORT_PERIOD.start,
    horizon: int = FORECAST_HORIZON,
    fill_gaps: bool = False,
    strict: bool = False,
    end: date | None = None,
) -> DataFrame:
    """Write each vertical's projected period-end units as ``forecast.csv``.

    A vertical whose series is too short or has gaps gets no forecast, and is named in a warning.

    Args:
        start: The first day whose sales count toward the total.
        horizon: How many days to forecast after the last day with sales.
        fill_gaps: Read absent days as days without sales.
        strict: Fail, after writing the table, if a vertical cannot be forecast.
        end: The last day whose sales are counted and fitted; by default all are.
    """
    totals = ShopDataset(spark, input_dir).vertical_projections(
        start, horizon, fill_gaps, end
    )
    path = f"{output_folder(spark, output)}/forecast.csv"
    written = write_report(
        totals.select("vertical", *PROJECTION_COLUMNS), path, ["vertical"]
    )
    failed_rows = written.filter(f"NOT {model.IS_FORECASTABLE}").collect()
    if failed_rows:
        message = "Cannot forecast " + ", ".join(
            f"{row.vertical} ({row.status})" for row in failed_rows
        )
        if strict:
            raise InputError(message)
        log.warning(message)
    return written


def infer_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the frequency of each market's series and whether it can be forecast."""
    return series.infer_frequency(ShopDataset(spark, input_dir).market_series())


def fill_series_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample each market's series to daily frequency, filling missing dates with zero sales."""
    return series.fill_gaps(ShopDataset(spark, input_dir).market_series())


def stl_decompose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each regular market series into trend, weekly seasonality and remainder."""
    return model.decompose(_load_market_series(spark, input_dir))


def robust_stl_decompose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run robust STL on each regular market series so spikes do not distort trend or seasonality."""
    return model.decompose(_load_market_series(spark, input_dir), robust=True)


def fit_arima_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ARIMA(1,1,0) parameters of each regular market series after seasonal adjustment."""
    return model.get_model_parameters(_load_market_series(spark, input_dir))


def forecast_daily(
    spark: SparkSession, input_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Forecast ``horizon`` days past the end of each regular market series."""
    forecasts = forecast_intervals(spark, input_dir, horizon)
    return forecasts.select(*MARKET_KEYS, "step", "sale_date", "yhat")


def forecast_intervals(
    spark: SparkSession, input_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Return each market's daily forecasts with 95% prediction intervals."""
    return model.forecast_days(_load_market_series(spark, input_dir), horizon)


def actual_and_forecast(
    spark: SparkSession, input_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Combine each market's history and forecast for charting."""
    return model.combine_history_and_forecast(
        _load_market_series(spark, input_dir), horizon
    )


def project_period_total(
    spark: SparkSession,
    input_dir: str,
    start: date = REPORT_PERIOD.start,
    horizon: int = FORECAST_HORIZON,
    end: date | None = None,
) -> DataFrame:
    """Project each market's period-end total as actual sales since ``start`` plus the forecast.

    Args:
        end: Last sales date included in the total and the model fit; defaults to no limit.
    """
    projections = ShopDataset(spark, input_dir).market_projections(start, horizon, end)
    return projections.select(*MARKET_KEYS, *PROJECTION_COLUMNS)


def reconcile_market_forecasts(
    spark: SparkSession, input_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Scale the market forecasts so that they sum to the vertical-level forecast."""
    shop = ShopDataset(spark, input_dir)
    start = REPORT_PERIOD.start
    return projection.reconcile_markets(
        shop.market_projections(start, horizon),
        shop.vertical_projections(start, horizon),
    )


def channel_forecast(
    spark: SparkSession,
    input_dir: str,
    period: Period = REPORT_PERIOD,
    horizon: int = FORECAST_HORIZON,
    history_start: date = HISTORY_PERIOD.start,
) -> DataFrame:
    """Project each channel's period-end units from its own orders since ``history_start``."""
    shop = ShopDataset(spark, input_dir)
    history_period = Period(history_start, period.end)
    return projection.project_channels(
        shop.attributed(),
        history_period,
        period.start,
        horizon,
        shop.verticals.values(),
    )


def forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    period: Period = BACKTEST_PERIOD,
    cutoff_day: int = 20,
) -> DataFrame:
    """Backtest market forecasts at monthly cutoffs against a weekly seasonal naive baseline."""
    if not 1 <= cutoff_day <= 27:
        raise InputError(f"cutoff_day must be from 1 to 27, not {cutoff_day}")
    cutoffs = [month.replace(day=cutoff_day) for month in period.months()]
    return backtest(_load_market_series(spark, input_dir), cutoffs)


def forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    period: Period = BACKTEST_PERIOD,
    cutoff_day: int = 20,
) -> DataFrame:
    """Summarize the bias and error of backtested month-end forecasts by vertical and month."""
    return summarize_backtest(forecast_backtest(spark, input_dir, period, cutoff_day))


def sales_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect daily sales spikes, such as train pre-sales, which the forecast does not model."""
    return outliers.find_spikes(ShopDataset(spark, input_dir).market_series())


def level_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the strongest level shift in each market's full history, to choose history start dates."""
    return outliers.find_level_shifts(
        series.build_daily_series(ShopDataset(spark, input_dir).sales_history())
    )


def despiked_forecast(
    spark: SparkSession,
    input_dir: str,
    start: date = REPORT_PERIOD.start,
    horizon: int = FORECAST_HORIZON,
    vertical: str = "train",
) -> DataFrame:
    """Compare a vertical's market projections fitted with and without historical spikes."""
    daily_sales = (
        ShopDataset(spark, input_dir)
        .market_series()
        .filter(f"vertical = {literal(vertical)}")
    )
    return projection.project_without_spikes(daily_sales, start, horizon).drop(
        "vertical"
    )
