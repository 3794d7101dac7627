"""Test per-vertical reports, their variants and planning steps against hand-calculated results."""

from channelbook.plans import loading, planning, reports
from tests.support import assert_same_rows
from tests.worked import date_in_2023

NO_SALES = (None,) * 5


def filter_active_rows(report):
    return report.filter("bdg != 0 OR orders != 0")


def totals(report):
    return (
        filter_active_rows(report)
        .filter("channel = 'total'")
        .select("vertical", "bdg", "orders", "tickets")
    )


def test_flight_report(spark, books):
    books.order(
        "flight", "1", tag="loyalty journey", discount=30, units=3, utm_campaign="12"
    )
    books.order("flight", "2", code="x", discount=10, units=2, utm_campaign="7")
    books.order("flight", "3", discount=99, utm_campaign="brand")
    books.order("flight", "4", "12-20 23:59", "y", "campaign affiliate", 20, units=2)
    books.order("flight", "5", status="refunded")
    books.order("flight", "6", sales_channel="B2B")
    books.order("flight", "7", "12-21")
    for action, cost in (("adwords", "20"), ("affiliate", "6"), ("offline", "100")):
        books.spend("Domestic Flight", action, cost)
    books.reported("flight", paid_orders=2)
    expected = [
        ("adwords", 200, 2, 5, 100, 40, 0.5),
        ("crm", 30, 1, 3, 30, 10, 0.25),
        ("affiliate", 80, 1, 2, 80, 40, 0.25),
        ("other_voucher", 10, 1, 2, 10, 5, 0.25),
        ("other", 0, 1, 1, 0, 0, 0.25),
        ("offline", 1000, *NO_SALES),
        ("total", 1320, 4, 8, 80, 40, 1),
    ]
    assert_same_rows(
        filter_active_rows(reports.flight_report(spark, books.write())), expected
    )


def test_bus_report(spark, books):
    books.order("bus", "1", tag="campaign", discount=50, units=4, status=None)
    books.order("bus", "1", code="x", tag="campaign", discount=12, units=2)
    books.order(
        "bus", "2", code="x", tag="campaign", discount=12, units=2, status="failed"
    )
    books.order("bus", "3", code="x", discount=7, status="FAILED")
    books.spend("Bus", "offline", "1.60")
    books.reported("bus", paid_orders=3)
    report = reports.bus_report(spark, books.write())
    expected = [
        ("adwords", 0, 3, 12, 0, 0, 1.5),
        ("campaign", 24, 2, 4, 12, 6, 1),
        ("cross_sell", None, *NO_SALES),
        ("other", 0, 1, 4, 0, 0, 0.5),
        ("offline", 16, *NO_SALES),
        ("total", 40, 2, 8, 20, 5, 1),
    ]
    assert_same_rows(report.filter("orders IS DISTINCT FROM 0"), expected)


def test_int_flight_report_and_phone_sales_adjustment(spark, books):
    for order_id, discount in (("1", 40), ("1", 40), ("1", 10), ("2", 40), (None, 500)):
        books.order(
            "int_flight", order_id, code="x", tag="affiliate loyalty", discount=discount
        )
    books.order("int_flight", "3", tag="loyalty", discount=8)
    books.order("int_flight", "3")
    books.reported("int_flight", paid_orders=1, extra_orders=2, extra_tickets=3.0)
    books.reported("int_flight", "06-30", paid_orders=9, extra_orders=9)
    assert_same_rows(
        filter_active_rows(reports.int_flight_report(spark, books.write())),
        [
            ("adwords", 0, 1, 2, 0, 0, 1 / 3),
            ("loyalty", 90, 2, 4, 45, 22.5, 2 / 3),
            ("other", 0, 1, 2, 0, 0, 1 / 3),
            ("total", 90, 3, 6, 30, 15, 1),
        ],
    )
    assert_same_rows(
        filter_active_rows(planning.adjust_totals(spark, books.write())),
        [
            ("adwords", 0, 1, 2, 0, 0, 0.2),
            ("loyalty", 90, 2, 4, 45, 22.5, 0.4),
            ("other", 0, 1, 2, 0, 0, 0.2),
            ("total", 90, 5, 9, 18, 10, 1),
        ],
    )


def test_int_hotel_report(spark, books):
    books.order(
        "Inthotel", "1", code="SLIH1", discount=20, units=2, sales_channel="B2B"
    )
    books.order("Inthotel", "2", code="slih2", tag="journey", discount=30, units=3)
    books.order("Inthotel", "3", code="x", tag="affiliate", discount=0, units=4)
    books.order("Inthotel", "4", code="x", tag="loyalty")
    expected = [
        ("loyalty", 20, 1, 2, 20, 10, 0.25),
        ("crm", 30, 1, 3, 30, 10, 0.25),
        ("other_voucher", 0, 1, 1, 0, 0, 0.25),
        ("other", 0, 1, 4, 0, 0, 0.25),
        ("total", 50, 4, 10, 12.5, 5, 1),
    ]
    assert_same_rows(
        filter_active_rows(reports.int_hotel_report(spark, books.write())), expected
    )


def test_brand_report(spark, books):
    books.add("channel_map", action_in_channels="sms", channel_type="sms")
    for action, cost in (
        ("sms", "1,000"),
        ("offline", "-2.5"),
        ("adwords", "7"),
        ("pr", "TBD"),
    ):
        books.spend("Brand", action, cost)
    books.spend("Brand", "seo", "9", "12-21")
    spend = {"sms": 20000, "offline": -25, "total": 19975}
    spend |= dict.fromkeys(("display", "seo", "pr", "social", "other"), 0)
    spend |= dict.fromkeys(
        ("adwords", "loyalty", "crm", "campaign", "affiliate", "other_voucher")
    )
    expected = [(channel, amount, *NO_SALES) for channel, amount in spend.items()]
    assert_same_rows(reports.brand_report(spark, books.write()), expected)


def test_fulfilled_hotel_report(spark, books):
    for vertical in ("hotel", "Inthotel"):
        for order_id, fulfilled in (("1", True), ("1", False), ("2", None)):
            books.order(
                vertical, order_id, code="x", discount=3, units=2, fulfilled=fulfilled
            )
    books.spend("Int. Hotel", "pr", "10")
    report = reports.fulfilled_hotel_report(spark, books.write())
    assert_same_rows(totals(report), [("hotel", 30, 1, 2), ("Inthotel", 103, 1, 2)])


def test_legacy_report(spark, books):
    for vertical in ("hotel", "bus", "train"):
        for order_id, order_time in enumerate(
            ("06-30", "12-20 00:00", "12-20 00:01", None)
        ):
            books.order(vertical, str(order_id), order_time)
    books.order("train", "9", "09-31")
    books.spend("Brand", "pr", "4", "09-31")
    expected = [
        ("hotel", 0, 1, 1),
        ("bus", 0, 4, 4),
        ("train", 0, 3, 3),
        ("brand", 40, None, None),
    ]
    assert_same_rows(
        totals(reports.legacy_actuals_report(spark, books.write())), expected
    )


def test_current_report(spark, books):
    books.order("bus", "changed", units=2, export_date=date_in_2023("07-11"))
    books.order("bus", "changed", units=30, export_date=date_in_2023("07-15"))
    books.order("bus", "cancelled", export_date=date_in_2023("07-11"))
    books.order("bus", "cancelled", status="FAILED", export_date=date_in_2023("12-30"))
    books.order("bus", "moved", export_date=None)
    books.order("bus", "moved", "05-01", export_date=date_in_2023("05-02"))
    for export_date in ("07-11", "07-15"):
        books.order("bus", None, units=100, export_date=date_in_2023(export_date))
    report = reports.current_actuals_report(spark, books.write())
    assert_same_rows(totals(report), [("bus", 0, 1, 230)])


def test_channel_classes(spark, books):
    books.order("hotel", "1", code="x", tag="cross", discount=1)
    books.order("hotel", "2", code="x", tag="guarantee", discount=99)
    for action, cost in (("adwords", "2"), ("display", "4"), ("offline", "5")):
        books.spend("Domestic Hotel", action, cost)
    spend_by_class = planning.channel_classes(spark, books.write()).collect()
    expected = [
        ("hotel", "performance", 30, 0.25),
        ("hotel", "non_performance", 90, 0.75),
    ]
    assert_same_rows(
        [row for row in spend_by_class if row.bdg or row.spend_share], expected
    )
    assert len(spend_by_class) == 14


def test_budget_pacing(spark, books):
    for month, budget in (
        ("09-01", 200.0),
        ("09-01", 100.0),
        ("09-02", 5.0),
        ("10-01", 0.0),
    ):
        books.plan("int_flight", "affiliate", month, plan_spend=budget)
    for order_date in ("08-31", "09-02", "09-03"):
        books.order("int_flight", "1", order_date, "x", "affiliate", 40)
    books.spend("Int. Flight", "affiliate", "11", "09-30")
    pacing = sorted(
        row[2:] for row in planning.budget_pacing(spark, books.write()).collect()
    )
    assert len(pacing) == 30
    assert pacing[:2] == [
        (date_in_2023("09-01"), 0, 10, 0),
        (date_in_2023("09-02"), 40, 20, 2),
    ]
    assert (pacing[3], pacing[29]) == (
        (date_in_2023("09-04"), 40, 40, 1),
        (date_in_2023("09-30"), 150, 300, 0.5),
    )


def test_validate_ledger(spark, books):
    books.add("channel_map", action_in_channels="sms", channel_type="sms")
    books.spend("Bus", "pr", "1,200")
    books.spend("Bus", "pr", "1,200")
    books.spend("Bus", "pr", "1,200", payee="")
    books.spend("bus", "sms", ", ", "09-31")
    books.spend("Bus", "lunch", "1.234")
    problems = loading.validate_ledger(spark, books.write()).select(
        "row_pos", "problem"
    )
    row_4_problems = ("bad_date", "blank_cost", "unknown_product", "multiple_mappings")
    expected = [(2, "double_entry"), (5, "bad_cost"), (5, "unmapped_action")]
    assert_same_rows(
        problems, [*expected, *((4, problem) for problem in row_4_problems)]
    )


def test_validate_order_exports(spark, books):
    books.order("flight", "NA", None, units=0)
    books.order("flight", "1", code="x", discount=0, status=None)
    books.order("flight", "2", discount=5, sales_channel="super_app")
    books.order("flight", "3", code="x", discount=-1, units=None)
    books.order("train", "4", "02-30", code="x")
    expected = [("flight", 4, 1, 1, 2, 1, 1, 1, 2), ("train", 1, 0, 1, 0, 0, 1, 0, 0)]
    assert_same_rows(loading.validate_order_exports(spark, books.write()), expected)
