"""Test plan vs. forecast, month-end outlook and profit against hand-calculated results."""

import pytest

from channelbook.cli import main
from channelbook.plans import planning, profit
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import Period
from tests.support import assert_same_rows
from tests.worked import date_in_2023


@pytest.fixture
def july(books):
    """Write bus sales of 10 seats a day through 20 July (25% via CRM), then 900 a day."""
    books.sales("bus", 1, "06-01", [10] * 50 + [900] * 40)
    books.order("bus", "1", "07-05", "x", "journey", 8, units=2)
    books.order("bus", "2", "07-15", units=6)
    books.order("bus", "3", "07-21", "x", "journey", 999, units=99)
    books.plan("bus", "crm", plan_spend=100.0, plan_tickets=155.0)
    books.plan("bus", "crm", plan_spend=200.0)
    books.plan("bus", "crm", "08-01", plan_spend=7.0, share_weight=0.5)
    return books.write()


def test_forecast_ignores_history_after_actuals_cutoff(spark, july):
    period = Period(date_in_2023("07-01"), date_in_2023("07-20"))
    report = planning.plan_actual_forecast(spark, july, period=period, horizon=11)
    actual = report.filter("orders > 0").select(
        "channel", "forecast_tickets", "expected_attainment"
    )
    assert_same_rows(actual, [("crm", 77.5, 0.5), ("other", 232.5, None)])
    allocation = planning.allocate_forecast(spark, july, period, horizon=11).filter(
        "share > 0"
    )
    assert_same_rows(
        allocation,
        [("bus", "crm", 0.25, 0.25, 77.5), ("bus", "other", 0.75, 0.75, 232.5)],
    )


def test_month_end_outlook(spark, july, tmp_path):
    command = ["month_end_outlook", "--input", july, "--output", str(tmp_path)]
    assert main([*command, "--as-of", "2023-07-31", "2023-08-01"]) == 0
    outlook = planning.month_end_outlook(
        spark, july, tmp_path, [date_in_2023("07-20"), date_in_2023("07-10")]
    )
    expected = [
        (date_in_2023("07-10"), "bus", "crm", 8, 2, 310, 1240, 300, 940),
        (date_in_2023("07-20"), "bus", "crm", 8, 2, 77.5, 310, 300, 10),
        (date_in_2023("07-20"), "bus", "other", 0, 6, 232.5, 0, None, None),
    ]
    assert_same_rows(outlook.filter("forecast_bdg IS NOT NULL"), expected)
    assert outlook.count() == 2 * 43


def test_outlook_matches_report_and_allocation_for_as_of_date(spark, messy_dir):
    outlook = planning.month_end_outlook(spark, messy_dir)
    period = Period(date_in_2023("12-01"), date_in_2023("12-10"))
    allocation = planning.allocate_forecast(spark, messy_dir, period, horizon=21)
    expected = allocation.join(
        ShopDataset(spark, messy_dir).report(period), ["vertical", "channel"]
    )
    columns = ("vertical", "channel", "bdg", "tickets", "forecast_tickets")
    snapshot = outlook.filter("as_of = '2023-12-10'").select(*columns)
    assert_same_rows(snapshot, expected.select(*columns).collect())
    assert outlook.count() == 516


def test_channel_profit(spark, books, tmp_path):
    for order_id, tag in (
        ("1", "journey"),
        ("1", "journey"),
        ("1", None),
        ("2", "guarantee"),
    ):
        books.order("hotel", order_id, tag=tag, discount=1)
    for order_id, order_date in (("3", "07-10"), ("4", "07-11"), ("5", "06-30")):
        books.order("hotel", order_id, order_date)
    entries = (
        ("1", 500, 90),
        ("1", -100, -10),
        ("2", 200, 40),
        ("03", 7, 7),
        ("5", 9, 9),
    )
    for entry in entries:
        books.value("hotel", *entry)
    books.value("bus", "4", 9, 9)
    books.spend("Domestic Hotel", "adwords", "10")
    books.reported("hotel", paid_orders=1)
    report = profit.channel_profit(spark, books.write(), tmp_path)
    expected = [
        ("adwords", 100, 1, None, 150, 30, -70, 1.5),
        ("crm", 20, 1, 1, 200, 40, 20, 10),
        ("other", 0, 3, 1, 200, 40, 40, None),
        ("total", 120, 4, 2, 600, 120, 0, 5),
    ]
    assert_same_rows(report.filter("orders > 0").drop("vertical"), expected)
    assert report.count() == 49
    unmatched_orders = spark.read.parquet(f"{tmp_path}/orders_without_entries.parquet")
    assert sorted(row.order_id for row in unmatched_orders.collect()) == ["3", "4"]


def test_customer_payback(spark, books):
    for mobile, order_date in (("b", "11-05"), ("a", "11-05"), ("a", "12-01")):
        books.order("train", "1", order_date, code="x", discount=20, mobile=mobile)
    books.order("train", None, "11-30", mobile="c")
    books.order("flight", "1", "12-24", mobile="c")
    for vertical, margin in (("train", 100), ("train", -30), ("flight", 250)):
        books.value(vertical, "1", 0, margin)
    books.spend("Train", "offline", "30", "11-01")
    books.spend("Train", "offline", "99", "12-01")
    expected = [
        ("other_voucher", 0, 2, 200, 50, -150),
        ("other_voucher", 1, 2, 200, 0, -150),
        ("organic", 0, 1, 100, 0, -100),
        ("organic", 1, 1, 100, 250, 150),
    ]
    payback = profit.customer_payback(spark, books.write())
    assert_same_rows(
        payback, [(date_in_2023("11-01"), "train", *row) for row in expected]
    )


def test_draft_budget_allocates_spend_by_margin(spark, books):
    # With an elasticity of 0.5, optimal spend is proportional to the square of the margin.
    for vertical, margin in (("bus", 30), ("flight", 40), ("Inthotel", -5)):
        books.order(vertical, "1", code="x", tag="journey", discount=10)
        books.value(vertical, "1", 100, margin)
        books.plan(vertical, "crm", "08-01", "draft_plan", plan_spend=100.0)
    period = Period(date_in_2023("07-01"), date_in_2023("07-31"))
    proposal = profit.draft_budget_by_margin(
        spark, books.write(), period, max_move=0.75
    )
    expected = [("bus", 30, 100), ("flight", 40, 175), ("Inthotel", -5, 25)]
    assert_same_rows(
        proposal.select("vertical", "margin_per_order", "proposed_spend"), expected
    )
    relaxed_proposal = profit.draft_budget_by_margin(
        spark, books.write(), period, max_move=0.9
    )
    assert_same_rows(
        relaxed_proposal.select("proposed_spend"), [(104.4,), (185.6,), (10,)]
    )
