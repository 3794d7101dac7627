"""Test properties of the forecast model on series with known expected results."""

import logging
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelbook.errors import InputError
from channelbook.forecasting import model
from channelbook.forecasting.arima import fit_drift_model
from channelbook.forecasting.projection import project_period_total
from channelbook.forecasting.series import pack_series
from channelbook.forecasting.smoothing import robust_stl, stl
from channelbook.plans import forecasts, loading
from tests import plain_forecast as plain
from tests.support import assert_same_rows, day, table

WEEKLY_SEASONALITY = np.array([-30.0, 10, 20, 5, 0, -15, 10])
START = day("2023-07-01")


def make_packed_series(spark, *series):
    rows = [
        ("bus", market, START + timedelta(n), float(y))
        for market, sales in enumerate(series)
        for n, y in enumerate(sales)
    ]
    return pack_series(
        table(spark, "vertical string, market_id long, sale_date date, y double", rows)
    )


def make_seasonal_trend(length):
    return 100 + 2 * np.arange(length) + np.resize(WEEKLY_SEASONALITY, length)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(-1000, 1000), min_size=14, max_size=60))
def test_stl_matches_pointwise_least_squares(sales):
    components = stl(np.array([sales], dtype=float))
    trend, seasonal = plain.decompose(sales)
    np.testing.assert_allclose(components["trend"][0], trend, atol=1e-8)
    np.testing.assert_allclose(components["seasonal"][0], seasonal, atol=1e-8)


@pytest.mark.parametrize("split", [stl, robust_stl])
@pytest.mark.parametrize("length", [14, 15, 28, 100])
def test_stl_recovers_noise_free_seasonality(split, length):
    seasonal = split(make_seasonal_trend(length)[None])["seasonal"][0]
    np.testing.assert_allclose(
        seasonal, np.resize(WEEKLY_SEASONALITY, length), atol=1e-6
    )


def test_robust_stl_assigns_spikes_to_residual():
    sales = make_seasonal_trend(140) + np.random.default_rng(1).normal(0, 2, 140)
    spike_indices = [20, 61, 62, 110]
    sales[spike_indices] += 400
    true_trend = 100 + 2 * np.arange(140)
    robust_fit = robust_stl(sales[None])
    standard_fit = stl(sales[None])
    assert np.abs(robust_fit["trend"][0] - true_trend).max() < 5
    assert np.abs(standard_fit["trend"][0] - true_trend).max() > 50
    assert (
        np.abs(robust_fit["seasonal"][0] - np.resize(WEEKLY_SEASONALITY, 140)).max() < 8
    )
    assert robust_fit["weight"][0][spike_indices].max() == 0


def test_fit_recovers_simulated_parameters():
    diffs = [3.0]
    for noise in np.random.default_rng(2).normal(0, 2, 20_000):
        diffs.append(3 + 0.6 * (diffs[-1] - 3) + noise)
    fitted = fit_drift_model(np.cumsum(diffs)[None])
    assert fitted["phi"][0] == pytest.approx(0.6, abs=0.02)
    assert fitted["drift"][0] == pytest.approx(3, abs=0.1)
    assert fitted["sigma2"][0] == pytest.approx(4, abs=0.15)


def test_fit_is_numerically_stable_with_large_drift():
    levels = np.cumsum(np.random.default_rng(3).normal(0, 1, 200))
    baseline_fit = fit_drift_model(levels[None])
    large_drift_fit = fit_drift_model((levels + 1e8 * np.arange(200))[None])
    assert large_drift_fit["phi"] == baseline_fit["phi"]
    assert large_drift_fit["sigma2"] == pytest.approx(baseline_fit["sigma2"], rel=1e-5)


def test_extrapolates_linear_trend_with_weekly_seasonality_exactly(spark):
    forecast_df = model.forecast_days(
        make_packed_series(spark, make_seasonal_trend(28)), 3
    )
    expected = [(1, 126, 0), (2, 168, 0), (3, 180, 0)]
    assert_same_rows(forecast_df.select("step", "yhat", "std_error"), expected)


def test_forecast_differences_decay_toward_drift(spark):
    fitted_df = spark.sql(
        "SELECT struct(0.5D AS phi, 2D AS drift, 100D AS level, 6D AS last_change, "
        "array_repeat(0D, 7) AS last_week) AS model"
    )
    assert fitted_df.selectExpr(model.predictions(3)).first()[0] == [104, 107, 109.5]


def test_zero_horizon_returns_empty_forecast(spark):
    series_df = make_packed_series(spark, [5] * 14)
    assert model.forecast_days(series_df, 0).isEmpty()
    assert_same_rows(
        project_period_total(series_df, START, 0).select("forecast", "total"), [(0, 70)]
    )


def test_series_in_same_batch_are_fitted_independently(spark):
    rng = np.random.default_rng(4)
    series = [rng.integers(0, 50, rng.choice([5, 14, 14, 14, 21])) for _ in range(400)]
    expected = [
        (market, *plain.fit(list(sales)))
        for market, sales in enumerate(series)
        if len(sales) >= 14
    ]
    fitted_df = model.fit(make_packed_series(spark, *series).coalesce(1)).filter(
        "model IS NOT NULL"
    )
    params_df = fitted_df.select(
        "market_id", "model.phi", "model.drift", "model.sigma2"
    )
    assert_same_rows(params_df, expected)


def test_report_warns_or_raises_for_unforecastable_verticals(spark, messy_dir, caplog):
    with caplog.at_level(logging.WARNING):
        forecasts.forecast_report(spark, messy_dir)
    assert "Inthotel (gaps), bus (gaps), undated (short)" in caplog.text
    with pytest.raises(InputError, match=r"bus \(gaps\)"):
        forecasts.forecast_report(spark, messy_dir, strict=True)


def test_fill_gaps_makes_verticals_with_gaps_forecastable(spark, messy_dir):
    before = {
        row.vertical: row
        for row in forecasts.forecast_report(spark, messy_dir).collect()
    }
    after = forecasts.forecast_report(spark, messy_dir, fill_gaps=True).collect()
    assert {row.vertical for row in after if row.total is None} == {"undated"}
    assert {row.vertical: row.actual for row in after} == pytest.approx(
        {vertical: row.actual for vertical, row in before.items()}
    )


def test_daily_sales_output_is_valid_forecast_input(spark, larger_dir, tmp_path):
    sales_df = loading.daily_sales(spark, larger_dir, tmp_path).filter(
        "order_date >= '2023-07-01'"
    )
    report_df = forecasts.forecast_report(spark, tmp_path, strict=True)
    expected = sales_df.groupBy("vertical").sum("units").collect()
    assert_same_rows(report_df.select("vertical", "actual"), expected)
    with pytest.raises(InputError, match="would be replaced"):
        loading.daily_sales(spark, tmp_path, tmp_path)
