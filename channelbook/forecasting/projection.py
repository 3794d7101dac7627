"""Period-end projections: sales to date plus the forecast for the remaining days."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from channelbook.forecasting.model import IS_FORECASTABLE, fit, fit_model, predictions
from channelbook.forecasting.outliers import flag_spikes
from channelbook.forecasting.series import (
    MARKET_KEYS,
    build_daily_series,
    fill_gaps,
    pack_series,
)
from channelbook.functions.numbers import array_sum, ratio, truncate_units
from channelbook.functions.sql import literal, lookup, is_in
from channelbook.operators.facts import filter_period
from channelbook.operators.frames import aggregate, with_columns
from channelbook.operators.lookups import prepare_lookup
from channelbook.settings.periods import Period
from channelbook.settings.verticals import Vertical
from channelbook.sources.sinks import materialize

PROJECTION_COLUMNS = ("status", "actual", "forecast", "total")

# Forecasts below this threshold are negative or numerical noise, so the market gets no allocation.
_MIN_FORECAST = 1e-6


def sales_to_date(start: date | str) -> str:
    """Sum a packed series' sales on or after ``start``, a date or a SQL date expression."""
    start_expr = literal(start) if isinstance(start, date) else start
    return array_sum(f"filter(days, day -> day.sale_date >= {start_expr}).y")


def project_period_total(
    packed_df: DataFrame,
    start: date | str,
    horizon: int | str,
    verticals: Iterable[Vertical] = (),
) -> DataFrame:
    """Add ``actual`` sales since ``start``, the ``forecast`` for ``horizon`` days, and ``total``.

    The model is fitted on the full series, including dates before ``start``. For verticals that
    count whole units, ``actual`` and ``forecast`` are truncated before they are summed.
    """
    uses_whole_units = is_in(
        "vertical", [vertical.name for vertical in verticals if vertical.whole_units]
    )
    measures = {
        "actual": sales_to_date(start),
        "forecast": array_sum(predictions(horizon)),
    }
    truncated = {
        name: f"IF({uses_whole_units}, {truncate_units(name)}, {name})"
        for name in measures
    }
    return with_columns(
        with_columns(with_columns(fit(packed_df), **measures), **truncated),
        total="actual + forecast",
    )


def reconcile_markets(markets_df: DataFrame, verticals_df: DataFrame) -> DataFrame:
    """Allocate each vertical's forecast proportionally across its active markets.

    The number of markets per vertical is unbounded, so this avoids a window by aggregating the
    market forecasts and joining the totals back to a materialized copy.
    """
    base_df = materialize(
        markets_df.filter(IS_FORECASTABLE).selectExpr(
            *MARKET_KEYS,
            "last_date",
            f"IF(forecast < {literal(_MIN_FORECAST)}, 0D, forecast) AS base_forecast",
        ),
        "market-forecasts",
    )
    join_keys = ["vertical", "last_date"]
    targets_df = aggregate(base_df, join_keys, base_sum="sum(base_forecast)").join(
        verticals_df.select(*join_keys, "forecast"), join_keys
    )
    share = ratio("base_forecast", "base_sum")
    return base_df.join(prepare_lookup(targets_df), join_keys).selectExpr(
        *MARKET_KEYS,
        "base_forecast",
        f"{share} AS share",
        f"{share} * forecast AS reconciled_forecast",
    )


def project_channels(
    facts_df: DataFrame,
    history: Period,
    start: date,
    horizon: int,
    verticals: Collection[Vertical],
) -> DataFrame:
    """Project units by vertical and label, treating days without orders as zero sales."""
    keys = ("vertical", "label")
    sales_df = filter_period(facts_df, history).withColumnRenamed(
        "order_date", "sale_date"
    )
    vertical_start = lookup(
        "vertical", {vertical.name: vertical.history_start for vertical in verticals}
    )
    series_df = fill_gaps(
        build_daily_series(sales_df, verticals, keys),
        keys,
        first_day=f"greatest({literal(history.start)}, {vertical_start})",
        last_day=literal(history.end),
    )
    projected_df = project_period_total(pack_series(series_df, keys), start, horizon)
    return projected_df.select(*keys, "actual", "forecast", "total")


def project_without_spikes(
    series_df: DataFrame, start: date, horizon: int, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Project each forecastable series both as observed and with spikes replaced by the baseline.

    Spikes are real sales, so ``actual`` still includes them.
    """
    flagged_df = with_columns(
        flag_spikes(series_df, keys), calm="IF(is_spike, baseline, y)"
    )
    packed_df = pack_series(flagged_df, keys, extra=["calm", "is_spike"]).filter(
        IS_FORECASTABLE
    )
    models = {"model": fit_model("days.y"), "calm": fit_model("days.calm")}
    projected_df = packed_df.withColumns(models).selectExpr(
        *keys,
        "bigint(size(filter(days, day -> day.is_spike))) AS spike_days",
        f"{sales_to_date(start)} AS actual",
        f"{array_sum(predictions(horizon))} AS forecast",
        f"{array_sum(predictions(horizon, 'calm'))} AS despiked_forecast",
    )
    return with_columns(projected_df, total="actual + despiked_forecast")
