"""Vectorized ARIMA(1,1,0) with drift for a matrix of equal-length series, one per row.

The first differences follow ``d[t] - drift = phi * (d[t-1] - drift) + noise``. For a given phi, the
drift and noise variance have closed-form estimates (Beach and MacKinnon, 1978), so the exact
Gaussian likelihood is maximized over phi alone. Grid search needs no initial value and cannot fail
to converge.
"""

import numpy as np

PHI_STEPS = 1000

# A series whose differences are all within this tolerance of their mean is treated as noise-free.
FLAT_TOLERANCE = 1e-6


def fit_drift_model(levels: np.ndarray) -> dict[str, np.ndarray]:
    """Fit ``phi``, ``drift`` and noise variance ``sigma2`` per series by maximum likelihood."""
    diffs = np.diff(levels)
    mean = diffs.mean(axis=1)
    centred = diffs - mean[:, None]
    n_obs = centred.shape[1]
    first = centred[:, :1]
    lagged = centred[:, :-1]
    current = centred[:, 1:]

    def row_sum(values: np.ndarray) -> np.ndarray:
        return values.sum(axis=1, keepdims=True)

    phi = np.arange(1 - PHI_STEPS, PHI_STEPS) / PHI_STEPS
    resid_sum = row_sum(current) - phi * row_sum(lagged)
    resid_sum_sq = (
        row_sum(current**2)
        - 2 * phi * row_sum(current * lagged)
        + phi**2 * row_sum(lagged**2)
    )
    drift = ((1 + phi) * first + resid_sum) / ((1 + phi) + (n_obs - 1) * (1 - phi))
    intercept = (1 - phi) * drift
    partial_sse = (
        (1 - phi**2) * (first - drift) ** 2 + resid_sum_sq - 2 * intercept * resid_sum
    )
    variance = np.maximum(
        (partial_sse + (n_obs - 1) * intercept**2) / n_obs, np.finfo(float).tiny
    )

    best_phi_idx = np.argmin(n_obs * np.log(variance) - np.log1p(-(phi**2)), axis=1)
    best_fit_idx = np.arange(len(best_phi_idx)), best_phi_idx
    has_noise = np.abs(centred).max(axis=1) > FLAT_TOLERANCE
    return {
        "phi": np.where(has_noise, phi[best_phi_idx], 0.0),
        "drift": mean + np.where(has_noise, drift[best_fit_idx], 0.0),
        "sigma2": np.where(has_noise, variance[best_fit_idx], 0.0),
    }
