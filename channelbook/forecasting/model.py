"""Model fitting and forecast expressions for packed series.

Only fitting runs outside the JVM. Each Arrow batch holds many series, and those of equal length are
fitted as one matrix to avoid the overhead of a Python call per series.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from channelbook.errors import require_at_least
from channelbook.forecasting.arima import fit_drift_model
from channelbook.forecasting.series import MARKET_KEYS
from channelbook.forecasting.smoothing import robust_stl, stl
from channelbook.functions.numbers import array_sum
from channelbook.operators.frames import with_columns
from channelbook.settings.periods import WEEK

IS_FORECASTABLE = "status = 'ok'"

# The z-score for a two-sided 95% prediction interval, assuming normal errors.
INTERVAL_WIDTH = 1.96

# Matrix size limits that keep a task's working memory within tens of megabytes.
_MATRIX_ROWS = 128
_MATRIX_CELLS = 50_000

Kernel = Callable[[np.ndarray], dict[str, np.ndarray]]


def _apply_by_length(
    kernel: Kernel, series: pa.Array, result_type: pa.StructType
) -> pa.Array:
    """Apply the kernel to batches of equal-length series, preserving input order and nulls."""
    lengths = series.value_lengths().fill_null(0).to_numpy()
    results = [pa.nulls(1, result_type)]
    result_indices = np.zeros(len(series), dtype=np.int64)
    offset = 1
    for length in np.unique(lengths[lengths > 0]):
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = np.clip(_MATRIX_CELLS // length, 1, _MATRIX_ROWS)
        for rows in np.split(
            same_length_rows, range(batch_size, len(same_length_rows), batch_size)
        ):
            fitted = kernel(
                series.take(rows).flatten().to_numpy().reshape(len(rows), length)
            )
            fields = [
                pa.array(list(fitted[field.name]), field.type) for field in result_type
            ]
            results.append(pa.StructArray.from_arrays(fields, fields=list(result_type)))
            result_indices[rows] = offset + np.arange(len(rows))
            offset += len(rows)
    return pa.concat_arrays(results).take(result_indices)


def _apply_per_series(
    kernel: Kernel, sales: str, scalars: Sequence[str] = (), arrays: Sequence[str] = ()
) -> Column:
    result_type = pa.struct(
        [(name, pa.float64()) for name in scalars]
        + [(name, pa.list_(pa.float64())) for name in arrays]
    )
    fields = [f"{name}: double" for name in scalars] + [
        f"{name}: array<double>" for name in arrays
    ]

    @arrow_udf(f"struct<{', '.join(fields)}>")
    def fit_series(series: pa.Array) -> pa.Array:
        return _apply_by_length(kernel, series, result_type)

    return fit_series(expr(sales))


def _fit_seasonally_adjusted(sales: np.ndarray) -> dict[str, np.ndarray]:
    seasonal = stl(sales)["seasonal"]
    adjusted = sales - seasonal
    return {
        **fit_drift_model(adjusted),
        "level": adjusted[:, -1],
        "last_change": adjusted[:, -1] - adjusted[:, -2],
        "last_week": seasonal[:, -WEEK:],
    }


def fit_model(sales: str) -> Column:
    """Fit an array of consecutive daily sales and return a struct of model parameters and state."""
    scalars = ("phi", "drift", "sigma2", "level", "last_change")
    return _apply_per_series(_fit_seasonally_adjusted, sales, scalars, ["last_week"])


def fit(packed_df: DataFrame) -> DataFrame:
    """Add a ``model`` column. Series that cannot be forecast get null and do not fail the job."""
    return packed_df.withColumn(
        "model", fit_model(f"IF({IS_FORECASTABLE}, days.y, NULL)")
    )


def prediction(step: str, model: str = "model") -> str:
    """Return the point forecast ``step`` days past the series end, without rounding or clipping."""
    phi, drift = f"{model}.phi", f"{model}.drift"
    ar_term = f"({model}.last_change - {drift}) * {phi} * (1 - pow({phi}, {step})) / (1 - {phi})"
    seasonal_term = f"{model}.last_week[({step} - 1) % {WEEK}]"
    return f"({model}.level + {step} * {drift} + {ar_term} + {seasonal_term})"


def forecast_steps(horizon: int | str) -> str:
    """Return an array of steps from 1 to ``horizon``, or an empty array if ``horizon`` is 0."""
    if isinstance(horizon, int):
        require_at_least(0, horizon=horizon)
    return f"slice(sequence(0, {horizon}), 2, {horizon})"


def predictions(horizon: int | str, model: str = "model") -> str:
    """Return an array of forecasts for the next ``horizon`` days, or null if the model is null."""
    forecasts = (
        f"transform({forecast_steps(horizon)}, step -> {prediction('step', model)})"
    )
    return f"IF({model} IS NULL, NULL, {forecasts})"


def decompose(
    packed_df: DataFrame, keys: Sequence[str] = MARKET_KEYS, robust: bool = False
) -> DataFrame:
    """Decompose each forecastable series into daily ``trend``, ``seasonal`` and ``resid`` values.

    The robust variant also returns each day's robustness ``weight`` (0 to 1) in the final fit.
    """
    extra_cols = ["weight"] if robust else []
    fields = ["trend", "seasonal", *extra_cols]
    components = _apply_per_series(
        robust_stl if robust else stl, "days.y", arrays=fields
    )
    zip_args = ", ".join(
        ["days.sale_date", "days.y", *(f"parts.{name}" for name in fields)]
    )
    daily_df = (
        packed_df.filter(IS_FORECASTABLE)
        .withColumn("parts", components)
        .selectExpr(
            *keys,
            f"inline(arrays_zip({zip_args})) AS (sale_date, y, {', '.join(fields)})",
        )
    )
    return daily_df.selectExpr(
        *keys,
        "sale_date",
        "y",
        "trend",
        "seasonal",
        "y - trend - seasonal AS resid",
        *extra_cols,
    )


def get_model_parameters(
    packed_df: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return the fitted parameters of each forecastable series."""
    fitted_df = fit(packed_df.filter(IS_FORECASTABLE))
    return fitted_df.select(
        *keys, "n_dates", "model.phi", "model.drift", "model.sigma2"
    )


def forecast_days(
    packed_df: DataFrame, horizon: int, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return daily forecasts (``yhat``) and 95% prediction intervals for each forecastable series.

    The intervals ignore uncertainty in the fitted parameters and the seasonal component.
    """
    psi_squared = "pow((1 - pow(model.phi, lag)) / (1 - model.phi), 2)"
    variance = f"model.sigma2 * {array_sum(f'transform(sequence(1, step), lag -> {psi_squared})')}"
    forecast_df = with_columns(
        fit(packed_df.filter(IS_FORECASTABLE)),
        step=f"explode({forecast_steps(horizon)})",
    ).selectExpr(
        *keys,
        "step",
        "date_add(last_date, step) AS sale_date",
        f"{prediction('step')} AS yhat",
        f"sqrt({variance}) AS std_error",
    )
    margin = f"{INTERVAL_WIDTH} * std_error"
    return with_columns(
        forecast_df, yhat_low=f"yhat - {margin}", yhat_high=f"yhat + {margin}"
    )


def combine_history_and_forecast(
    packed_df: DataFrame, horizon: int, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return each series' daily actuals followed by any forecasts, distinguished by ``kind``."""
    actuals = "transform(days, day -> struct(day.sale_date, 'actual' AS kind, day.y AS units))"
    forecast_struct = (
        "struct(date_add(last_date, step) AS sale_date, 'forecast' AS kind, "
        f"{prediction('step')} AS units)"
    )
    forecasts = f"transform({forecast_steps(f'IF(model IS NULL, 0, {horizon})')}, step -> {forecast_struct})"
    return fit(packed_df).selectExpr(*keys, f"inline(concat({actuals}, {forecasts}))")
