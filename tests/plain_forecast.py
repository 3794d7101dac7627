"""Unoptimized reference forecast model that processes one series and one point at a time."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import run_sql

Series = dict[date, float]


@cache
def _local_linear_weights(length: int, span: int, at: int) -> np.ndarray:
    distances = np.abs(np.arange(length) - at)
    bandwidth = np.sort(distances)[:span].max() + max(span - length, 0) // 2
    sqrt_weights = np.sqrt(np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3)
    design = np.column_stack([np.ones(length), np.arange(length) - at])
    return np.linalg.pinv(design * sqrt_weights[:, None])[0] * sqrt_weights


def _smooth(values: np.ndarray, span: int, extend: int = 0) -> np.ndarray:
    points = range(-extend, len(values) + extend)
    return np.array(
        [_local_linear_weights(len(values), span, at) @ values for at in points]
    )


def decompose(sales: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and weekly seasonal components from an STL decomposition."""
    y = np.array(sales)
    trend = np.zeros(len(y))
    for _ in range(5):
        cycle = np.zeros(len(y) + 14)
        for weekday in range(7):
            cycle[weekday::7] = _smooth((y - trend)[weekday::7], 7, extend=1)
        low_pass = cycle
        for width in (7, 7, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycle[7:-7] - _smooth(low_pass, 9)
        trend = _smooth(y - seasonal, 15)
    return trend, seasonal


class ModelFit(NamedTuple):
    phi: float
    drift: float
    sigma2: float


def fit_differenced_series(diffs: np.ndarray) -> ModelFit:
    """Fit an AR(1) model by maximum likelihood, using a grid search over ``phi``."""
    n = len(diffs)
    if np.abs(diffs - diffs.mean()).max() <= 1e-6:
        return ModelFit(0.0, float(diffs.mean()), 0.0)
    phi = np.arange(-999, 1000) / 1000
    z = diffs[1:, None] - phi * diffs[:-1, None]
    mu = ((1 + phi) * diffs[0] + z.sum(axis=0)) / ((1 + phi) + (n - 1) * (1 - phi))
    sse = (1 - phi**2) * (diffs[0] - mu) ** 2 + ((z - (1 - phi) * mu) ** 2).sum(axis=0)
    best_index = np.argmin(n * np.log(sse / n) - np.log(1 - phi**2))
    return ModelFit(
        float(phi[best_index]), float(mu[best_index]), float(sse[best_index] / n)
    )


def fit(sales: list[float]) -> ModelFit:
    """Fit an ARIMA(1,1,0) model with drift to the seasonally adjusted series."""
    return fit_differenced_series(np.diff(np.array(sales) - decompose(sales)[1]))


def forecast(sales: list[float], horizon: int = 11) -> list[float]:
    """Forecast the next ``horizon`` days recursively."""
    seasonal = decompose(sales)[1]
    adjusted = np.array(sales) - seasonal
    phi, drift, _ = fit_differenced_series(np.diff(adjusted))
    level = adjusted[-1]
    diff = adjusted[-1] - adjusted[-2]
    predictions = []
    for step in range(horizon):
        diff = drift + phi * (diff - drift)
        level += diff
        predictions.append(float(level + seasonal[step % 7 - 7]))
    return predictions


def status(series: Series) -> str:
    """Return ``ok`` if the series can be forecast, otherwise ``short`` or ``gaps``."""
    if len(series) < 14:
        return "short"
    return "ok" if max(series) - min(series) == timedelta(len(series) - 1) else "gaps"


def project(series: Series, whole_units: bool = False) -> tuple:
    """Return ``(status, actual, forecast, total)`` for a series."""

    def to_reported_value(value: float) -> float:
        return float(math.trunc(round(value, 6)) if whole_units else value)

    actual = to_reported_value(
        sum(y for sale_date, y in series.items() if sale_date >= date(2023, 7, 1))
    )
    if status(series) != "ok":
        return status(series), actual, None, None
    predicted = to_reported_value(sum(forecast(list(series.values()))))
    return "ok", actual, predicted, actual + predicted


def read_series(sql: str, input_dir: str) -> dict[tuple, Series]:
    """Load one series per key from a query that returns key columns, ``sale_date`` and a value."""
    series_by_key: dict[tuple, Series] = defaultdict(dict)
    for *key, sale_date, y in run_sql(
        f"SELECT * FROM ({sql}) ORDER BY sale_date", input_dir
    ).fetchall():
        series_by_key[tuple(key)][sale_date] = y
    return dict(series_by_key)
