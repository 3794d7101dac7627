"""Tests for row filters, rule precedence and code sheet lookups, using hand-computed cases."""

import json
from datetime import datetime
from itertools import combinations, product

import pytest

from channelbook.errors import InputError
from channelbook.operators.facts import is_in_period
from channelbook.plans.shop import ShopDataset
from channelbook.settings.periods import Period
from channelbook.settings.verticals import VERTICALS, apply_overrides
from tests.shop_data import make_export_row, write_inputs
from tests.support import day

ORGANIC = "organic"
OTHER = "other_voucher"
CAMPAIGN = "campaign"
AFFILIATE = "affiliate"
TAGGED_VERTICALS = ("hotel", "flight", "bus", "int_flight", "Inthotel")

# Each case pairs (tag, code, campaign, discount) with the expected label for each vertical above.
CASES = [
    ((None, None, None, 0), [ORGANIC] * 5),
    (("Loyalty", "x1", None, 5), ["loyalty"] * 4 + [OTHER]),
    (("loyalty campaign", "x1", None, 5), [CAMPAIGN] * 3 + ["loyalty", CAMPAIGN]),
    (("campaign affiliate", "x1", None, 5), [AFFILIATE] * 3 + [CAMPAIGN, AFFILIATE]),
    (("journey-cross", "x1", None, 5), ["cross_sell"] + ["crm"] * 4),
    (("journey", None, None, 5), ["crm", "crm", ORGANIC, ORGANIC, "crm"]),
    (("journey", "NA", None, 5), ["crm", "crm", ORGANIC, ORGANIC, "crm"]),
    (("Campaign", "x1", None, 0), [CAMPAIGN] * 4 + [ORGANIC]),
    (("Campaign", "x1", None, None), [CAMPAIGN] * 5),
    ((None, "SLIH9", None, 5), [OTHER] * 4 + ["loyalty"]),
    (("guarantee", "x1", "123", 5), ["guarantee_adwords"] + [OTHER] * 4),
    (("guarantee", "x1", None, 5), ["guarantee_organic"] + [OTHER] * 4),
    (
        ("affiliate-guarantee", "x1", "123", 5),
        ["guarantee_affiliate"] + [AFFILIATE] * 4,
    ),
    (("guarantee affiliate", "x1", "123", 5), [AFFILIATE] * 5),
]


def make_shop(spark, input_dir, vertical, rows, **tables):
    defaults = {"sales_channel": "Super_App", "status": "issue-succeeded"}
    export_rows = [
        make_export_row(vertical, **{"order_id": f"{n:04d}", **defaults, **row})
        for n, row in enumerate(rows)
    ]
    return ShopDataset(
        spark,
        write_inputs(input_dir, **{VERTICALS[vertical].table: export_rows}, **tables),
    )


def collect_column(df, column):
    return [row[column] for row in df.orderBy("order_id").collect()]


def case_rows():
    fields = ("tag", "discount_code", "utm_campaign", "discount")
    return [dict(zip(fields, row, strict=True)) for row, _ in CASES]


@pytest.mark.parametrize("vertical", TAGGED_VERTICALS)
def test_assigns_expected_labels(spark, tmp_path, vertical):
    facts_df = make_shop(spark, tmp_path, vertical, case_rows()).attributed(vertical)
    assert collect_column(facts_df, "label") == [
        labels[TAGGED_VERTICALS.index(vertical)] for _, labels in CASES
    ]


@pytest.mark.parametrize(
    ("vertical", "weakest_first"),
    [
        (
            "hotel",
            ["loyalty", "journey", "campaign", "cross", "guarantee", "affiliate"],
        ),
        ("flight", ["loyalty", "journey", "campaign", "affiliate"]),
        ("bus", ["loyalty", "journey", "campaign", "affiliate"]),
        ("int_flight", ["journey", "affiliate", "campaign", "loyalty"]),
        ("Inthotel", ["journey", "campaign", "affiliate"]),
    ],
)
def test_highest_priority_keyword_determines_label(
    spark, tmp_path, vertical, weakest_first
):
    label_by_keyword = {
        "journey": "crm",
        "cross": "cross_sell",
        "guarantee": "guarantee_organic",
    }
    keywords = ["affiliate", "campaign", "cross", "guarantee", "journey", "loyalty"]
    keyword_sets = [
        subset for size in range(7) for subset in combinations(keywords, size)
    ]
    rows, expected = [], []
    for subset, code in product(keyword_sets, ["x1", None]):
        rows.append({"tag": " ".join(subset).upper(), "discount_code": code})
        matched_labels = [
            label_by_keyword.get(kw, kw) for kw in weakest_first if kw in subset
        ]
        if code is None and vertical in ("bus", "int_flight"):
            matched_labels = []
        expected.append([OTHER if code else ORGANIC, *matched_labels][-1])
    facts_df = make_shop(spark, tmp_path, vertical, rows).attributed(vertical)
    assert collect_column(facts_df, "label") == expected


@pytest.mark.parametrize(
    ("vertical", "expected"),
    [
        ("hotel", [True, False, False, True, True, False]),
        ("flight", [True, False, True, True, True, True]),
        ("bus", [False] * 6),
    ],
)
def test_is_paid_flag_is_independent_of_label(spark, tmp_path, vertical, expected):
    rows = [
        *case_rows()[-4:],
        {"utm_campaign": "7"},
        {"utm_campaign": "7", "discount_code": "x"},
    ]
    facts_df = make_shop(spark, tmp_path, vertical, rows).attributed(vertical)
    assert collect_column(facts_df, "is_paid") == expected


def test_train_tag_comes_from_last_sheet_row_per_code_family(spark, tmp_path):
    sheet = [(9, "abcde2", "campaign"), (1, "ABCDE1", "journey"), (5, "ab", "loyalty")]
    sheet += [(2, "erase", "loyalty"), (3, "ERASE", None)]
    codes = [
        {"row_pos": n, "discountcode": c, "discountcategory": tag}
        for n, c, tag in sheet
    ]
    rows = [{"discount_code": code} for code in ("AbCdE9", "ab", "abz", "erased", None)]
    facts_df = make_shop(
        spark, tmp_path, "train", rows, voucher_codes=codes
    ).attributed("train")
    assert collect_column(facts_df, "tag") == ["campaign", "loyalty", None, None, None]
    assert collect_column(facts_df, "label") == [
        CAMPAIGN,
        "loyalty",
        OTHER,
        OTHER,
        ORGANIC,
    ]


@pytest.mark.parametrize(
    ("vertical", "field", "kept", "dropped"),
    [
        ("bus", "status", ["failed", None], ["FAILED"]),
        ("flight", "status", ["issue-succeeded"], ["Issue-Succeeded", None]),
        ("flight", "sales_channel", ["Unknown"], ["web_app", None]),
        ("hotel", "sales_channel", ["web_app"], ["Web_App", "B2B", None]),
        ("Inthotel", "sales_channel", ["B2B", None], []),
        ("int_flight", "order_id", ["007"], ["NULL", "", None]),
    ],
)
def test_row_filters(spark, tmp_path, vertical, field, kept, dropped):
    shop = make_shop(
        spark, tmp_path, vertical, [{field: value} for value in kept + dropped]
    )
    assert collect_column(shop.reportable(vertical), field) == kept
    assert shop.facts(vertical).count() == len(kept + dropped)


@pytest.mark.parametrize(
    ("mode", "count"), [("day", 3), ("instant", 2), ("text", 3), ("off", 6)]
)
def test_date_filter_modes(spark, tmp_path, mode, count):
    times = ["06-30 23:59", "07-01 00:00", "07-31 00:00", "07-31 09:00", "08-01 00:00"]
    rows = [
        {"order_time": datetime.fromisoformat(f"2023-{time}")} for time in times
    ] + [{}]
    july = Period(day("2023-07-01"), day("2023-07-31"))
    facts_df = make_shop(spark, tmp_path, "bus", rows).facts("bus")
    assert facts_df.filter(is_in_period(july, mode)).count() == count


def test_settings_file_overrides_filters_and_rules(spark, tmp_path):
    rules = [{"label": "crm", "code_starts": "it's"}]
    settings = {"hotel": {"storefronts": ["Kiosk"], "rules": rules}}
    (tmp_path / "verticals.json").write_text(json.dumps(settings))
    rows = [
        {"sales_channel": "Kiosk", "discount_code": code} for code in ("IT'S-1", "x")
    ] + [{}]
    facts_df = make_shop(spark, tmp_path, "hotel", rows).attributed("hotel")
    assert collect_column(facts_df, "label") == ["crm", ORGANIC]


@pytest.mark.parametrize(
    "settings",
    [
        {"ferry": {}},
        {"bus": {"colour": "red"}},
        {"bus": {"name": "coach"}},
        {"bus": {"rules": [{"label": "radio"}]}},
        {"bus": {"history_start": "soon"}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(InputError):
        apply_overrides(settings)
