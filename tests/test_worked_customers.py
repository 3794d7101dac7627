"""Test voucher and customer analyses against hand-calculated results."""

from channelbook.plans import customers, vouchers
from tests.support import assert_same_rows
from tests.worked import date_in_2023


def test_voucher_spend_per_order(spark, books):
    for discount in (5, 5, None):
        books.order("train", "1", code="x", discount=discount, empty_seat_fraction=0.5)
        books.order("int_flight", "1", code="x", discount=discount)
    books.order("train", None, code="x", discount=9)
    expected = [
        ("train", "1", "other_voucher", 3, 4.5, 2, 5, True),
        ("int_flight", "1", "other_voucher", 3, 3, 1, 5, False),
    ]
    assert_same_rows(vouchers.voucher_spend_per_order(spark, books.write()), expected)


def test_voucher_spend_per_order_handles_discount_edge_cases(spark, books):
    discounts_by_order = {
        "unknown": [None, None],
        "zero": [0, 0, None],
        "mixed": [0, 0, None, 5, 5, 7, 9],
        "cancelling": [5, -5, -5],
        None: [0, 3],
    }
    for order_id, discounts in discounts_by_order.items():
        for discount in discounts:
            books.order("int_flight", order_id, code="x", discount=discount)
    books.order("int_flight", "mixed", code="x", tag="journey", discount=5)
    expected = [
        ("int_flight", "unknown", "other_voucher", 2, 2, 0, 0, False),
        ("int_flight", "zero", "other_voucher", 3, 3, 1, 0, False),
        ("int_flight", "mixed", "other_voucher", 7, 7, 4, 21, True),
        ("int_flight", "mixed", "crm", 1, 1, 1, 5, False),
        ("int_flight", "cancelling", "other_voucher", 3, 3, 2, 0, True),
    ]
    assert_same_rows(vouchers.voucher_spend_per_order(spark, books.write()), expected)


def test_train_code_catalog(spark, books):
    books.sheet(("ABCDE1", "journey"), ("abcde2", "campaign"), ("blank", None))
    redemptions = (
        ("1", "07-01", "ABCDE9"),
        ("1", "08-01", "abcde9"),
        ("2", "02-30", "blank1"),
    )
    for redemption in (*redemptions, (None, "07-01", "abcd"), ("3", "07-01", "NA")):
        books.order("train", *redemption)
    expected = [
        (
            "abcde9",
            True,
            "campaign",
            2,
            1,
            date_in_2023("07-01"),
            date_in_2023("08-01"),
        ),
        ("blank1", True, None, 1, 1, None, None),
        ("abcd", False, None, 1, 0, date_in_2023("07-01"), date_in_2023("07-01")),
        (None, False, None, 1, 1, date_in_2023("07-01"), date_in_2023("07-01")),
    ]
    assert_same_rows(vouchers.train_code_catalog(spark, books.write()), expected)


def test_sheet_recategorization(spark, books):
    books.sheet(("moved", "journey"), ("moved", "loyalty"), ("moved", "campaign"))
    books.sheet(("stays", "journey"), ("stays", "Summer Journey"))
    for order_id, code in (
        ("1", "moved1"),
        ("1", "moved1"),
        ("2", "moved2"),
        ("3", "stays1"),
    ):
        books.order("train", order_id, code=code, discount=5)
    expected = [(date_in_2023("07-01"), "crm", "campaign", 2, 3, 10)]
    assert_same_rows(vouchers.sheet_recategorization(spark, books.write()), expected)


def test_tag_rule_conflicts(spark, books):
    for vertical, code in (
        ("bus", "x"),
        ("bus", "y"),
        ("bus", None),
        ("int_flight", "x"),
    ):
        books.order(vertical, "1", code=code, tag="LoyaltyCampaign")
    books.order("bus", "2", code="x", tag="loyalty loyalty")
    row_counts = (
        ("bus", "campaign", 2),
        ("bus", "organic", 1),
        ("int_flight", "loyalty", 1),
    )
    expected = [
        ("loyaltycampaign", *key, "campaign,loyalty", count, 2)
        for *key, count in row_counts
    ]
    assert_same_rows(vouchers.tag_rule_conflicts(spark, books.write()), expected)


def test_top_voucher_codes(spark, books):
    redemptions = (
        ("1", "B", 30),
        ("1", "b", 30),
        ("2", "a", 30),
        ("3", "c", 20),
        ("4", "c", 20),
    )
    for order_id, code, discount in redemptions:
        books.order("int_flight", order_id, code=code, discount=discount)
    top_codes = vouchers.top_voucher_codes(spark, books.write(), count=2).drop(
        "vertical", "label"
    )
    assert_same_rows(top_codes, [(1, "c", 2, 40, 0.4), (2, "a", 1, 30, 0.3)])


def test_voucher_sharing_groups(spark, books):
    mobiles_by_code = {
        "pair": "ab",
        "five": "bcdef",
        "public": "apqrst",
        "own": "uu",
        "Q": "y",
        "q": "z",
    }
    for code, mobiles in mobiles_by_code.items():
        for mobile in mobiles:
            books.order("flight", "1", code=code, mobile=mobile, status="refunded")
    expected = [(mobile, "a", 6, 1 + (mobile == "b")) for mobile in "abcdef"]
    expected += [("y", "y", 2, 1), ("z", "y", 2, 1)]
    assert_same_rows(vouchers.voucher_sharing_groups(spark, books.write()), expected)


def test_new_vs_returning(spark, books):
    for order_id, is_new in (("1", True), ("1", True), ("2", True), ("3", False)):
        books.order("flight", order_id, tag="journey", discount=10, new_customer=is_new)
    books.order("flight", "4", discount=10, units=4)
    expected = [
        ("crm", "new", 2, 3, 30, 15),
        ("crm", "returning", 1, 1, 10, 10),
        ("organic", "unknown", 1, 4, 0, 0),
    ]
    assert_same_rows(customers.new_vs_returning(spark, books.write()), expected)


def test_customer_acquisition(spark, books):
    books.order(
        "flight", "1", "05-02", tag="affiliate", discount=3, mobile="01234567890"
    )
    books.order("Inthotel", "1", "05-02", mobile="+9991234567890")
    for order_id in ("1", "1", None):
        books.order(
            "train", order_id, "09-09", code="x", discount=20, mobile="1234567890"
        )
    books.order("hotel", "5", None, mobile="1234567890")
    expected = [
        (
            "1234567890",
            date_in_2023("05-02"),
            "Inthotel",
            "organic",
            date_in_2023("09-09"),
            3,
            3,
            23,
        )
    ]
    assert_same_rows(customers.customer_acquisition(spark, books.write()), expected)


def test_cohort_retention(spark, books):
    for mobile in "abcd":
        books.order("flight", "1", "05-31", tag="journey", mobile=mobile)
    for mobile, order_date, code in (
        ("a", "06-01", None),
        ("a", "06-09", None),
        ("b", "06-30", "x"),
    ):
        books.order("train", "2", order_date, code, mobile=mobile)
    books.order("hotel", "3", "08-01", "x", mobile="a")
    monthly_retention = [(0, 4, 0, 1), (1, 2, 1, 0.5), (3, 1, 0, 0.25)]
    expected = [(date_in_2023("05-01"), "crm", *row) for row in monthly_retention]
    assert_same_rows(customers.cohort_retention(spark, books.write()), expected)


def test_cross_sell_conversion(spark, books):
    trips = (
        ("train", "07-01", "a"),
        ("flight", "07-01", "a"),
        ("flight", "07-01", "b"),
    )
    for vertical, order_date, mobile in (
        *trips,
        ("train", "07-03", "b"),
        ("flight", "07-06", "b"),
    ):
        books.order(vertical, "0", order_date, mobile=mobile)
    stays = (
        ("1", "07-01", "a"),
        ("2", "07-15", "a"),
        ("3", "07-16", "a"),
        ("4", "07-05", "b"),
    )
    for order_id, order_date, mobile in (*stays, stays[0]):
        books.order("hotel", order_id, order_date, mobile=mobile)
    expected = [("flight", 2, 1, 7), ("none", 1, 1, None), ("train", 1, 1, 2)]
    assert_same_rows(
        customers.cross_sell_conversion(spark, books.write()).drop("label"), expected
    )
