"""Test audits, trends and time series checks against hand-calculated results."""

from channelbook.plans import audits, channels, forecasts
from tests.support import assert_same_rows
from tests.worked import date_in_2023


def test_ledger_spend(spark, books):
    for action, channel in (("sms", "sms"), ("sms", "radio"), ("retainer", None)):
        books.add("channel_map", action_in_channels=action, channel_type=channel)
    for action, cost in (("sms", "1"), ("sms", "2"), ("retainer", "4"), ("lunch", "5")):
        books.spend("Bus", action, cost)
    expected = [
        ("bus", "sms", "sms", 2, 30, 2, True, 60),
        ("bus", "sms", "radio", 2, 30, 1, False, 0),
        ("bus", "retainer", None, 1, 40, 1, False, 0),
        ("bus", "lunch", None, 1, 50, 0, False, 0),
    ]
    assert_same_rows(audits.ledger_spend(spark, books.write()), expected)


def test_filtered_out_sales(spark, books):
    for sales_channel in ("AP", " ap", " ap", "B2B"):
        books.order("hotel", "1", units=2, sales_channel=sales_channel)
    books.order("bus", "2", status="FAILED")
    books.order("bus", "3", "06-01", status="FAILED")
    expected = [
        ("hotel", " ap", None, True, 2, 1, 4),
        ("hotel", "B2B", None, False, 1, 1, 2),
        ("bus", None, "FAILED", False, 1, 1, 1),
    ]
    assert_same_rows(audits.filtered_out_sales(spark, books.write()), expected)


def test_paid_search_units(spark, books):
    for vertical in ("flight", "bus"):
        books.order(vertical, "1", units=5, utm_campaign="77")
        books.order(vertical, "2")
        books.reported(vertical, paid_orders=10)
    expected = [("flight", 10, 1, 5, 2, 6, 50, 30), ("bus", 10, 0, 0, 2, 6, None, 30)]
    assert_same_rows(audits.paid_search_units(spark, books.write()), expected)


def test_guarantee_cost(spark, books):
    books.order("hotel", "1", tag="Affiliate-Guarantee", discount=1, units=2)
    books.order("hotel", "2", tag="guarantee", discount=2, utm_campaign="5")
    books.order("hotel", "3", tag="guarantee affiliate", discount=3)
    books.order("hotel", "4", discount=4)
    books.order("hotel", "5", "05-31", tag="guarantee")
    expected = [
        (date_in_2023("07-01"), "guarantee_affiliate", 1, 2, 10, 0.1),
        (date_in_2023("07-01"), "guarantee_adwords", 1, 1, 20, 0.2),
        (date_in_2023("05-01"), "guarantee_organic", 1, 1, 0, None),
    ]
    assert_same_rows(audits.guarantee_cost(spark, books.write()), expected)


def test_channel_overlap(spark, books):
    books.order("flight", "1", tag="journey", utm_campaign="5")
    for order_id, tag in (
        ("1", None),
        ("1", None),
        ("2", "journey"),
        ("3", None),
        ("4", None),
    ):
        books.order("flight", order_id, tag=tag)
    books.order("bus", "2")
    expected = [
        ("flight", "adwords", "crm", 1, 1, 2),
        ("flight", "adwords", "organic", 1, 1, 3),
        ("flight", "crm", "organic", 1, 2, 3),
    ]
    assert_same_rows(audits.channel_overlap(spark, books.write()), expected)


def test_period_rule_comparison(spark, books):
    for vertical in ("flight", "Inthotel"):
        for units, order_time in (
            (1, "06-30"),
            (2, "12-20 00:00"),
            (4, "12-20 09:00"),
            (8, None),
        ):
            books.order(vertical, str(units), order_time, units=units)
    books.order("train", "1", "11-31")
    expected = [
        ("flight", "organic", 2, 6, 1, 2),
        ("Inthotel", "organic", 2, 6, 4, 15),
        ("train", "organic", 0, 0, 1, 1),
    ]
    assert_same_rows(audits.period_rule_comparison(spark, books.write()), expected)


def test_paid_campaign_reconciliation(spark, books):
    books.order("hotel", "1", units=3, utm_campaign="07")
    books.order("hotel", "2", code="x", utm_campaign="07")
    books.order("flight", "3", code="x", units=2, utm_campaign="7")
    for vertical, paid_orders in (
        ("hotel", 4),
        ("flight", 2),
        ("flight", 3),
        ("bus", 9),
    ):
        books.reported(vertical, utm_campaign="7", paid_orders=paid_orders)
    expected = [
        ("hotel", "07", 1, 3, 0, -1),
        ("hotel", "7", 0, 0, 4, 4),
        ("flight", "7", 1, 2, 5, 4),
    ]
    assert_same_rows(
        audits.paid_campaign_reconciliation(spark, books.write()), expected
    )


def test_late_row_restatement(spark, books):
    for order_id, units, export_date in (
        ("1", 1, "08-01"),
        ("1", 2, "08-02"),
        ("2", 4, "09-01"),
    ):
        books.order("bus", order_id, units=units, export_date=date_in_2023(export_date))
    books.order("bus", "3", units=8)
    expected = [("bus", "organic", date_in_2023("07-01"), 2, 9, 3, 15, 2)]
    assert_same_rows(audits.late_row_restatement(spark, books.write()), expected)


def test_channel_cube(spark, books):
    for order_date in ("07-31", "07-31", "08-01"):
        books.order("train", "1", order_date, code="x", discount=5)
    books.order("bus", "1", "07-01", code="x", discount=2)
    books.order("bus", "1", "07-01", discount=9)
    cube = {
        row[:3]: row[3:]
        for row in channels.channel_cube(spark, books.write()).collect()
    }
    assert len(cube) == 20
    assert cube["train", "other_voucher", "2023-07"] == (1, 2, 5)
    assert cube["train", "other_voucher", "2023-08"] == (1, 1, 5)
    assert cube["train", "all", "all"] == (1, 3, 5)
    assert cube["bus", "all", "2023-07"] == (1, 2, 2)
    assert cube["all", "organic", "all"] == (1, 1, 0)
    assert cube["all", "all", "all"] == (2, 5, 7)


def test_rolling_cost_per_order(spark, books):
    for order_id, order_date, discount in (
        ("1", "06-04", 10),
        ("2", "06-20", 2),
        ("2", "07-05", 4),
    ):
        books.order("bus", order_id, order_date, "x", "journey", discount)
    rows = channels.rolling_cost_per_order(spark, books.write()).collect()
    by_date = {row.end_date: row[3:] for row in rows if row[:2] == ("bus", "crm")}
    assert len(rows) == 37 * 173
    assert [
        by_date[date_in_2023(day)]
        for day in ("07-01", "07-02", "07-17", "07-18", "08-01", "08-02")
    ] == [
        *((12, 2, 6), (2, 1, 2), (6, 1, 6)),
        *((4, 1, 4), (4, 1, 4), (0, 0, 0)),
    ]


def test_month_over_month(spark, books):
    for order_id, order_date, discount in (
        ("1", "06-30", 10),
        ("2", "07-01", 15),
        ("3", "07-31", 20),
    ):
        books.order("bus", order_id, order_date, "x", "journey", discount)
    changes = channels.channel_month_over_month(spark, books.write())
    expected = [
        ("bus", "crm", date_in_2023("06-01"), 10, 1, 0, 0, None, None),
        ("bus", "crm", date_in_2023("07-01"), 35, 2, 10, 1, 10, 15),
        ("bus", "crm", date_in_2023("08-01"), 0, 0, 35, 2, -35, 0),
    ]
    assert_same_rows(changes.filter("orders + prev_orders > 0"), expected)


def test_infer_frequency(spark, books):
    books.sales("bus", 1, "07-01", [0] * 14)
    books.sales("bus", 2, "07-01", [1] * 14, every=7)
    books.sales("flight", 1, "06-05", [1, 1, 1, 1, None, 1])
    expected = [
        ("bus", 1, 14, date_in_2023("07-01"), date_in_2023("07-14"), 1, 0, "ok"),
        ("bus", 2, 14, date_in_2023("07-01"), date_in_2023("09-30"), 7, 78, "gaps"),
        (
            "flight",
            1,
            3,
            date_in_2023("06-07"),
            date_in_2023("06-10"),
            None,
            1,
            "short",
        ),
    ]
    assert_same_rows(forecasts.infer_frequency(spark, books.write()), expected)


def test_fill_series_gaps(spark, books):
    books.sales("bus", 1, "07-01", [2, None, 0])
    books.sales("bus", 1, "07-01", [3])
    filled = forecasts.fill_series_gaps(spark, books.write()).drop(
        "vertical", "market_id"
    )
    expected = [
        (date_in_2023("07-01"), 5, False),
        (date_in_2023("07-02"), 0, True),
        (date_in_2023("07-03"), 0, False),
    ]
    assert_same_rows(filled, expected)


def test_sales_spikes(spark, books):
    weekly_series = (
        [4, 6, 19, 8, 10],
        [4, 6, 14, 8, 10],
        [1, 1, 5, 1, 1],
        [1, 1, 50, 1],
    )
    for market, units in enumerate(weekly_series):
        books.sales("train", market, "07-01", units, every=7)
    expected = [("train", 0, date_in_2023("07-15"), 19, 7, 12)]
    assert_same_rows(forecasts.sales_spikes(spark, books.write()), expected)


def test_level_shifts(spark, books):
    books.sales("flight", 1, "05-01", [9, 11] * 8 + [1, 3] * 8)
    books.sales("flight", 2, "05-01", [5] * 40)
    books.sales("flight", 3, "05-01", [1] * 14 + [9] * 13)
    expected = [("flight", 1, date_in_2023("05-17"), 10, 2, 16 / 17)]
    assert_same_rows(forecasts.level_shifts(spark, books.write()), expected)
