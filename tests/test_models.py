"""Validate the models against reference solutions, simple baselines and held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from channelbook.models import budget
from channelbook.plans import channels, customers, planning, vouchers
from channelbook.plans.attribution_sql import LABELLED
from channelbook.plans.customers_sql import PURCHASES
from channelbook.plans.loading_sql import DAILY_SALES, SPEND
from channelbook.settings.layout import LEDGER_CHANNELS
from channelbook.settings.verticals import VERTICALS
from tests.shop_data import make_export_row, generate_messy_tables, write_inputs
from tests.support import assert_same_rows, day, run_sql, table


@pytest.fixture(params=["larger_dir", "messy_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_spend_response_matches_normal_equations(spark, input_dir):
    dates = pd.date_range("2023-07-01", "2023-12-20").date
    orders = {row[:2]: row[-1] for row in run_sql(DAILY_SALES, input_dir).fetchall()}
    costs = Counter()
    for _, date, vertical, _, channel, cost in run_sql(SPEND, input_dir).fetchall():
        costs[vertical, channel, date] += cost

    expected = []
    for vertical in VERTICALS:
        y = np.array([orders.get((vertical, date), 0) for date in dates], float)
        daily_spend = [
            [costs[vertical, channel, date] for channel in LEDGER_CHANNELS]
            for date in dates
        ]
        spend = np.array(daily_spend, float)
        has_variance = np.ptp(spend, axis=0) > 0
        weekday_dummies = [[date.weekday() == i for i in range(7)] for date in dates]
        x = np.column_stack(
            [spend / 1e6 * has_variance, np.arange(len(dates)), weekday_dummies]
        )
        penalty = np.diag(
            [*np.where(has_variance, (spend / 1e6).var(axis=0), 1), *[0] * 8]
        )
        weights = np.linalg.solve(x.T @ x + penalty, x.T @ y)
        r2 = 1 - ((y - x @ weights) ** 2).mean() / y.var() if y.var() else None
        for i, channel in enumerate(LEDGER_CHANNELS):
            expected.append((vertical, channel, spend[:, i].sum(), weights[i], r2))
    assert_same_rows(channels.spend_response_model(spark, input_dir), expected)


def most_common_label(counts):
    return min(counts, key=lambda label: (-counts[label], label)) if counts else None


def test_code_classifier_meets_prefix_baseline_on_holdout(spark, input_dir):
    sql = f"""SELECT discount_code, min(order_date) < '2023-11-01',
            list(label) FILTER (label IN ('affiliate', 'campaign', 'crm', 'loyalty'))
        FROM ({LABELLED}) WHERE discount_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""
    holdout_labels = {}
    counts_by_prefix = defaultdict(Counter)
    for code, is_before_cutoff, labels in run_sql(sql, input_dir).fetchall():
        known_label = most_common_label(Counter(labels))
        if known_label and is_before_cutoff:
            counts_by_prefix[code[:2]][known_label] += 1
        else:
            holdout_labels[code] = known_label
    label_counts = sum(counts_by_prefix.values(), Counter())

    rows = vouchers.code_channel_classifier(spark, input_dir).collect()
    assert_same_rows([row[:2] for row in rows], holdout_labels.items())
    assert all(
        row.predicted_label in label_counts and 0.25 <= row.confidence <= 1
        for row in rows
    )
    labelled = [row for row in rows if row.known_label]
    if len(labelled) >= 200:
        num_correct = sum(row.predicted_label == row.known_label for row in labelled)
        baseline = sum(
            most_common_label(counts_by_prefix[row[0][:2]] or label_counts) == row[1]
            for row in labelled
        )
        assert num_correct >= max(baseline, 0.95 * len(labelled))


@pytest.mark.parametrize("form", ["promo-{mark}-{n}", "promotion{n}{mark}"])
def test_code_classifier_uses_features_beyond_prefix(spark, tmp_path, form):
    rows = [
        make_export_row(
            "bus",
            discount_code=form.format(mark=tag[:3], n=n),
            tag=tag,
            order_time=datetime(2023, 7 if n % 2 else 12, 1),
        )
        for tag in ("affiliate", "loyalty")
        for n in range(100)
    ]
    predictions_df = vouchers.code_channel_classifier(
        spark, write_inputs(tmp_path, bus_bookings=rows)
    )
    assert (
        predictions_df.where(
            "predicted_label = known_label AND confidence > 0.9"
        ).count()
        == 100
    )


def test_code_classifier_returns_empty_without_training_data(spark, messy_dir):
    assert vouchers.code_channel_classifier(
        spark, messy_dir, day("2000-01-01")
    ).isEmpty()


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_repeat_purchase_model_beats_channel_baseline_on_holdout(spark, input_dir):
    sql = f"""SELECT mobile, first_date, first_label,
            bool_or(order_date - first_date BETWEEN 1 AND 30) AS repeated
        FROM ({PURCHASES}) GROUP BY ALL"""
    all_customers = run_sql(sql, input_dir).fetchall()
    predictions_df = customers.repeat_purchase_model(spark, input_dir)
    rows = predictions_df.collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [c for c in all_customers if c[1] >= day("2023-10-01")],
    )
    assert all(0 <= row.score <= 1 for row in rows)

    holdout = pd.DataFrame(
        [r for r in rows if r[1] <= day("2023-11-20")], columns=predictions_df.columns
    )
    if holdout.repeated.sum() >= 500:
        training = pd.DataFrame([c for c in all_customers if c[1] < day("2023-09-01")])
        baseline_scores = holdout.first_label.map(training.groupby(2)[3].mean()).fillna(
            0
        )
        baseline_auc = area_under_roc(baseline_scores, holdout.repeated)
        assert area_under_roc(holdout.score, holdout.repeated) > baseline_auc
        assert holdout.score.mean() == pytest.approx(holdout.repeated.mean(), abs=0.04)


def test_future_purchases_do_not_leak_into_scores(spark, tmp_path):
    def make_booking(mobile, order_time, tag=None):
        return make_export_row(
            "Inthotel", mobile=mobile, order_id=mobile, order_time=order_time, tag=tag
        )

    tables = generate_messy_tables()
    tables["int_hotel_bookings"] += [
        make_booking(mobile, datetime(2023, 10, 5)) for mobile in ("once", "twice")
    ]
    tables["int_hotel_bookings"].append(
        make_booking("twice", datetime(2023, 10, 6), "affiliate")
    )
    predictions_df = customers.repeat_purchase_model(
        spark, write_inputs(tmp_path, **tables)
    )
    one_time_buyer, repeat_buyer = (
        predictions_df.where("mobile IN ('once', 'twice')").orderBy("mobile").collect()
    )
    assert (one_time_buyer.repeated, repeat_buyer.repeated) == (False, True)
    assert one_time_buyer.score == repeat_buyer.score


def test_reallocation_preserves_total_spend_without_reducing_orders(spark, input_dir):
    allocations = planning.budget_reallocation(spark, input_dir).toPandas()
    assert not allocations.duplicated(["vertical", "channel"]).any()
    assert allocations.proposed_spend.sum() == pytest.approx(
        allocations.planned_spend.sum()
    )
    assert (
        (allocations.proposed_spend / allocations.planned_spend - 1).abs()
        <= 0.25 + 1e-9
    ).all()
    assert allocations.orders_as_proposed.sum() >= allocations.orders_as_planned.sum()
    unfitted = allocations[allocations.elasticity.isna()]
    assert (unfitted.proposed_spend == unfitted.planned_spend).all()


def test_reallocation_matches_grid_search_on_known_curves(spark):
    curve_params = {"crm": (40, 0.4), "adwords": (3, 0.7), "loyalty": (0.1, 0.6)}
    weekly_rows = [
        ("bus", channel, float(spend), scale * spend**elasticity)
        for channel, (scale, elasticity) in curve_params.items()
        for spend in (500, 1000, 2000, 4000)
    ]
    fitted_curves = budget.fit_response_curves(
        table(
            spark,
            "vertical string, channel string, bdg double, orders double",
            weekly_rows,
        )
    )
    month = day("2024-01-01")
    budgets_df = table(
        spark,
        "month_start date, vertical string, channel string, planned_spend double",
        [(month, "bus", channel, 5000.0) for channel in curve_params],
    )
    allocations = (
        budget.reallocate_budgets(budgets_df, fitted_curves, month, 0.9)
        .toPandas()
        .set_index("channel")
    )
    allocations = allocations.loc[list(curve_params)]
    assert list(allocations.elasticity) == pytest.approx([0.4, 0.7, 0.6])

    crm_grid, adwords_grid = np.meshgrid(*[np.arange(500, 9501, 10.0)] * 2)
    splits = np.column_stack(
        [
            crm_grid.ravel(),
            adwords_grid.ravel(),
            15000 - crm_grid.ravel() - adwords_grid.ravel(),
        ]
    )
    splits = splits[(splits[:, 2] >= 500) & (splits[:, 2] <= 9500)]
    orders = (
        splits / 5000
    ) ** allocations.elasticity.to_numpy() @ allocations.orders_as_planned.to_numpy()
    assert list(allocations.proposed_spend) == pytest.approx(
        splits[orders.argmax()], abs=10
    )
