"""Test the forecast jobs against a brute-force reference implementation of the model."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from channelbook.plans import forecasts, planning
from channelbook.plans.attribution_sql import LABELLED
from channelbook.plans.forecasts_sql import SALES_SPIKES, SERIES
from channelbook.plans.loading_sql import nan_to_null
from channelbook.plans.reports_sql import ACTUALS_REPORT
from channelbook.settings.periods import month_end
from tests import plain_forecast as plain
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def markets(input_dir):
    return plain.read_series(
        f"SELECT * EXCLUDE (source_rows) FROM ({SERIES})", input_dir
    )


@pytest.fixture(scope="module")
def regular(markets):
    return {
        key: series for key, series in markets.items() if plain.status(series) == "ok"
    }


@pytest.fixture(scope="module")
def verticals(input_dir):
    sql = f"""SELECT vertical, sale_date, coalesce(sum({nan_to_null("units")}), 0) FROM sales_history
        WHERE vertical IS NOT NULL GROUP BY 1, 2"""
    return {
        vertical: {
            day: y
            for day, y in series.items()
            if day and (vertical != "flight" or day >= date(2023, 6, 7))
        }
        for (vertical,), series in plain.read_series(sql, input_dir).items()
    }


@pytest.fixture(scope="module")
def vertical_totals(verticals):
    return {
        name: plain.project(series, name == "flight")
        for name, series in verticals.items()
    }


@pytest.fixture(scope="module")
def forecast_days(regular):
    return [
        (*key, step, max(series) + timedelta(step), yhat)
        for key, series in regular.items()
        for step, yhat in enumerate(plain.forecast(list(series.values())), 1)
    ]


@pytest.fixture(scope="module")
def trials(markets):
    rows = []
    for key, series in markets.items():
        for cutoff in (date(2023, month, 20) for month in range(7, 12)):
            history = [y for day, y in series.items() if day <= cutoff]
            actual = np.array(
                [y for day, y in series.items() if cutoff < day <= month_end(cutoff)]
            )
            expected_days = (month_end(cutoff) - min(series)).days + 1
            if len(history) >= 14 and len(history) + len(actual) == expected_days:
                yhat = plain.forecast(history, len(actual))
                naive = np.resize(history[-7:], len(actual))
                errors = np.abs(actual - yhat).mean(), np.abs(actual - naive).mean()
                rows.append((*key, cutoff, actual.sum(), sum(yhat), *errors))
    return rows


@pytest.fixture(scope="module")
def allocation(input_dir, vertical_totals):
    report_rows = run_sql(
        f"""SELECT vertical, channel, coalesce(tickets, 0), max({nan_to_null("share_weight")})
        FROM ({ACTUALS_REPORT})
            LEFT JOIN (FROM marketing_plan WHERE month_start = '2023-12-01')
            USING (vertical, channel)
        WHERE orders IS NOT NULL
            AND channel NOT IN ('pr', 'sms', 'social', 'display', 'seo', 'offline', 'total')
        GROUP BY ALL""",
        input_dir,
    ).fetchall()
    rows = []
    for vertical in {row[0] for row in report_rows}:
        channel_rows = [row[1:] for row in report_rows if row[0] == vertical]
        total_tickets = sum(tickets for _, tickets, _ in channel_rows)
        shares = {
            channel: tickets / total_tickets if total_tickets else 0.0
            for channel, tickets, _ in channel_rows
        }
        weights = {
            channel: shares[channel] if w is None else w
            for channel, _, w in channel_rows
        }
        total = vertical_totals.get(vertical, [None])[-1]
        weight_sum = sum(weights.values())
        for channel, weight in weights.items():
            allocated = (
                total * weight / weight_sum
                if total is not None and weight_sum
                else None
            )
            rows.append((vertical, channel, shares[channel], weight, allocated))
    return rows


def test_stl_decomposition(spark, input_dir, regular):
    expected = [
        (*key, day, y, trend, seasonal, y - trend - seasonal)
        for key, series in regular.items()
        for (day, y), trend, seasonal in zip(
            series.items(), *plain.decompose(list(series.values())), strict=True
        )
    ]
    assert_same_rows(forecasts.stl_decompose(spark, input_dir), expected)


def test_robust_stl_components_sum_to_observed_values(spark, input_dir, regular):
    reconstructed_df = forecasts.robust_stl_decompose(spark, input_dir).selectExpr(
        "vertical",
        "market_id",
        "sale_date",
        "trend + seasonal + resid",
        "weight BETWEEN 0 AND 1",
    )
    expected = [
        (*key, day, y, True)
        for key, series in regular.items()
        for day, y in series.items()
    ]
    assert_same_rows(reconstructed_df, expected)


def test_arima_parameters(spark, input_dir, regular):
    expected = [
        (*key, len(series), *plain.fit(list(series.values())))
        for key, series in regular.items()
    ]
    assert_same_rows(forecasts.fit_arima_drift(spark, input_dir), expected)


def test_daily_forecasts(spark, input_dir, forecast_days):
    assert_same_rows(forecasts.forecast_daily(spark, input_dir), forecast_days)


def test_prediction_intervals(spark, input_dir, regular, forecast_days):
    params_by_key = {
        key: plain.fit(list(series.values())) for key, series in regular.items()
    }
    expected = []
    for *key, step, day, yhat in forecast_days:
        phi, _, sigma2 = params_by_key[tuple(key)]
        std_error = math.sqrt(sigma2 * (np.cumsum(phi ** np.arange(step)) ** 2).sum())
        expected.append(
            (
                *key,
                step,
                day,
                yhat,
                std_error,
                yhat - 1.96 * std_error,
                yhat + 1.96 * std_error,
            )
        )
    assert_same_rows(forecasts.forecast_intervals(spark, input_dir), expected)


def test_actual_and_forecast(spark, input_dir, markets, forecast_days):
    actual_rows = [
        (*key, day, "actual", y)
        for key, series in markets.items()
        for day, y in series.items()
    ]
    forecast_rows = [
        (*key, day, "forecast", yhat) for *key, _, day, yhat in forecast_days
    ]
    assert_same_rows(
        forecasts.actual_and_forecast(spark, input_dir), actual_rows + forecast_rows
    )


def test_market_projections(spark, input_dir, markets):
    expected = [
        (*key, *plain.project(series, key[0] == "flight"))
        for key, series in markets.items()
    ]
    assert_same_rows(forecasts.project_period_total(spark, input_dir), expected)


def test_forecast_report(spark, input_dir, vertical_totals):
    expected = [
        (vertical, *projection) for vertical, projection in vertical_totals.items()
    ]
    assert_same_rows(forecasts.forecast_report(spark, input_dir), expected)


def test_market_forecast_reconciliation(
    spark, input_dir, regular, verticals, vertical_totals
):
    base_forecasts, base_totals = {}, Counter()
    for (vertical, market), series in regular.items():
        if max(series) == max(verticals[vertical]):
            forecast = plain.project(series, vertical == "flight")[2]
            base_forecasts[vertical, market] = forecast if forecast >= 1e-6 else 0.0
            base_totals[vertical] += base_forecasts[vertical, market]
    expected = []
    for (vertical, market), forecast in base_forecasts.items():
        share = forecast / base_totals[vertical] if base_totals[vertical] else None
        total = vertical_totals[vertical][2]
        expected.append(
            (
                vertical,
                market,
                forecast,
                share,
                None if None in (share, total) else share * total,
            )
        )
    assert_same_rows(forecasts.reconcile_market_forecasts(spark, input_dir), expected)


def test_channel_forecast(spark, input_dir):
    sql = f"""SELECT vertical, label, order_date AS sale_date, coalesce(sum(units), 0)
        FROM ({LABELLED}) WHERE order_date BETWEEN
            IF(vertical = 'flight', DATE '2023-06-07', DATE '2023-05-01') AND DATE '2023-12-20'
        GROUP BY ALL"""
    expected = []
    for key, series in plain.read_series(sql, input_dir).items():
        start_date = date(2023, 6, 7) if key[0] == "flight" else date(2023, 5, 1)
        days = [
            start_date + timedelta(n)
            for n in range((date(2023, 12, 21) - start_date).days)
        ]
        expected.append(
            (*key, *plain.project({day: series.get(day, 0.0) for day in days})[1:])
        )
    assert_same_rows(forecasts.channel_forecast(spark, input_dir), expected)


def test_backtest(spark, input_dir, trials):
    assert_same_rows(forecasts.forecast_backtest(spark, input_dir), trials)


def test_accuracy_summary(spark, input_dir, trials):
    expected = []
    for key in {(trial[0], trial[2]) for trial in trials}:
        actual, yhat, mae, naive_mae = np.array(
            [t[3:] for t in trials if (t[0], t[2]) == key]
        ).T
        ratio_terms = (
            (yhat - actual, actual),
            (np.abs(yhat - actual), actual),
            (mae, naive_mae),
        )
        ratios = [
            num.sum() / denom.sum() if denom.sum() else None
            for num, denom in ratio_terms
        ]
        expected.append((*key, len(actual), *ratios))
    assert_same_rows(forecasts.forecast_accuracy(spark, input_dir), expected)


def test_despiked_forecast(spark, input_dir, regular):
    sql = f"SELECT vertical, market_id, sale_date, baseline FROM ({SALES_SPIKES})"
    spikes = plain.read_series(sql, input_dir)
    expected = []
    for key, series in regular.items():
        if key[0] == "train":
            _, actual, forecast, _ = plain.project(series)
            despiked = plain.project({**series, **spikes.get(key, {})})[2]
            expected.append(
                (
                    key[1],
                    len(spikes.get(key, {})),
                    actual,
                    forecast,
                    despiked,
                    actual + despiked,
                )
            )
    assert_same_rows(forecasts.despiked_forecast(spark, input_dir), expected)


def test_forecast_allocation(spark, input_dir, allocation):
    assert len(allocation) == 43
    assert_same_rows(planning.allocate_forecast(spark, input_dir), allocation)


def test_plan_actual_forecast(spark, input_dir, allocation):
    allocated_by_key = {row[:2]: row[-1] for row in allocation}
    report_rows = run_sql(
        f"""SELECT vertical, channel, a, b, c, bdg, orders, tickets
        FROM (FROM ({ACTUALS_REPORT}) WHERE channel <> 'total') FULL JOIN (
            SELECT vertical, channel, sum({nan_to_null("plan_spend")}) AS a, sum(plan_orders) AS b,
                sum({nan_to_null("plan_tickets")}) AS c
            FROM marketing_plan WHERE month_start BETWEEN '2023-07-01' AND '2023-12-31'
                AND vertical IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
        ) USING (vertical, channel)""",
        input_dir,
    ).fetchall()

    def ratio_to_plan(value, target):
        return value / target if value is not None and target else None

    expected = [
        (
            *line,
            allocated_by_key.get(line[:2]),
            ratio_to_plan(line[5], line[2]),
            ratio_to_plan(allocated_by_key.get(line[:2]), line[4]),
        )
        for line in report_rows
    ]
    assert_same_rows(planning.plan_actual_forecast(spark, input_dir), expected)
