"""Vectorized weekly STL decomposition for a matrix of equal-length series, one per row.

Based on Cleveland, Cleveland, McRae and Terpenning (1990), "STL: a seasonal-trend decomposition
procedure based on loess". Time and memory are linear in the series length.
"""

import numpy as np

from channelbook.settings.periods import WEEK

# Standard STL smoothing spans and iteration count for a period of 7.
SEASONAL_SPAN = 7
LOW_PASS_SPAN = 9
TREND_SPAN = 15
INNER_ITERATIONS = 5

# Robust STL runs fewer inner iterations between reweightings. A few outer iterations are enough to
# isolate spikes; many more would also reject normal observations.
OUTER_ITERATIONS = 5
ROBUST_INNER_ITERATIONS = 2

_WEIGHT_FLOOR = 1e-12
_MIN_SPREAD = 1e-6
_FLOAT_TOLERANCE = 1e-9


def loess(
    values: np.ndarray, span: int, weights: np.ndarray | None = None, extend: int = 0
) -> np.ndarray:
    """Apply tricube-weighted local linear regression, extrapolating ``extend`` points per end."""
    length = values.shape[1]
    window_size = min(span, length)
    targets = np.arange(-extend, length + extend)[:, None]
    neighbours = np.clip(targets - span // 2, 0, length - window_size) + np.arange(
        window_size
    )
    offsets = neighbours - targets
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (span - window_size) // 2
    kernel = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    weighted_powers = np.stack([kernel, kernel * offsets, kernel * offsets**2], axis=1)

    def compute_moments(series: np.ndarray) -> np.ndarray:
        windows = np.ascontiguousarray(series.T)[neighbours]
        return (weighted_powers @ windows).transpose(1, 2, 0)

    # The weight floor makes a window that contains only outliers fall back to equal weights.
    robust_weights = (
        np.ones((1, length)) if weights is None else np.maximum(weights, _WEIGHT_FLOOR)
    )
    total_weight, *weighted_sums = compute_moments(robust_weights)
    mean_x, mean_x_sq = weighted_sums / total_weight
    mean_y, mean_xy, _ = compute_moments(robust_weights * values) / total_weight
    var_x = mean_x_sq - mean_x**2
    slope = (mean_xy - mean_x * mean_y) / np.where(var_x > _MIN_SPREAD, var_x, np.inf)
    return mean_y - slope * mean_x


def _moving_average(values: np.ndarray, window_size: int) -> np.ndarray:
    length = values.shape[1] - window_size + 1
    return (
        sum(values[:, start : start + length] for start in range(window_size))
        / window_size
    )


def _run_stl_inner_loop(
    sales: np.ndarray,
    trend: np.ndarray,
    iterations: int,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    cycle = np.empty((sales.shape[0], sales.shape[1] + 2 * WEEK))
    for _ in range(iterations):
        detrended = sales - trend
        for weekday in range(WEEK):
            subseries_idx = np.s_[:, weekday::WEEK]
            subseries_weights = None if weights is None else weights[subseries_idx]
            cycle[subseries_idx] = loess(
                detrended[subseries_idx], SEASONAL_SPAN, subseries_weights, extend=1
            )
        low_pass = _moving_average(
            _moving_average(_moving_average(cycle, WEEK), WEEK), 3
        )
        seasonal = cycle[:, WEEK:-WEEK] - loess(low_pass, LOW_PASS_SPAN)
        trend = loess(sales - seasonal, TREND_SPAN, weights)
    return trend, seasonal


def stl(sales: np.ndarray) -> dict[str, np.ndarray]:
    """Return the ``trend`` and ``seasonal`` components of each series."""
    trend, seasonal = _run_stl_inner_loop(sales, np.zeros_like(sales), INNER_ITERATIONS)
    return {"trend": trend, "seasonal": seasonal}


def robust_stl(sales: np.ndarray) -> dict[str, np.ndarray]:
    """Run iteratively reweighted STL, also returning each day's ``weight`` (0 for outliers)."""
    trend, seasonal = _run_stl_inner_loop(
        sales, np.zeros_like(sales), ROBUST_INNER_ITERATIONS
    )
    min_threshold = _FLOAT_TOLERANCE * (1 + np.abs(sales).max(axis=1, keepdims=True))
    for _ in range(OUTER_ITERATIONS):
        abs_resid = np.abs(sales - trend - seasonal)
        threshold = np.maximum(
            6 * np.median(abs_resid, axis=1, keepdims=True), min_threshold
        )
        weights = (1 - np.minimum(abs_resid / threshold, 1) ** 2) ** 2
        trend, seasonal = _run_stl_inner_loop(
            sales, trend, ROBUST_INNER_ITERATIONS, weights
        )
    return {"trend": trend, "seasonal": seasonal, "weight": weights}
