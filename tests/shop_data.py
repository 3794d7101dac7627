"""Builders for test input directories. All IDs, codes, phone numbers and names are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from channelbook.settings.layout import LEDGER_CHANNELS, LEDGER_PRODUCTS
from channelbook.settings.verticals import VERTICALS
from channelbook.sources import schemas

NAN = float("nan")

SCHEMAS = {
    **{
        v.table: schemas.export_schema(v, schemas.DETAIL_FIELDS)
        for v in VERTICALS.values()
    },
    "spend_ledger": {**schemas.SPEND_LEDGER_SCHEMA, "remark": "string"},
    "voucher_codes": schemas.VOUCHER_CODES_SCHEMA,
    "channel_map": schemas.CHANNEL_MAP_SCHEMA,
    "reported_orders": {
        **schemas.CAMPAIGN_ORDERS_SCHEMA,
        **schemas.TELEPHONE_SALES_SCHEMA,
    },
    "sales_history": schemas.SALES_HISTORY_SCHEMA,
    "marketing_plan": schemas.MARKETING_PLAN_SCHEMA,
    "draft_plan": schemas.MARKETING_PLAN_SCHEMA,
    "order_values": schemas.ORDER_VALUES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

Rows = Sequence[Mapping[str, object]]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input's schema, filling missing columns with null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(input_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet files, using an empty table for any not provided."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_export_row(vertical: str, **fields: object) -> dict[str, object]:
    """Build an export row, mapping canonical field names to the vertical's column names."""
    columns = VERTICALS[vertical].columns
    if fields.get("discount") is not None:
        fields["discount"] = Decimal(str(fields["discount"]))
    return {
        columns[field]: value for field, value in fields.items() if field in columns
    }


_TAGS = (
    *(
        None,
        None,
        "",
        "N/A",
        "Loyalty",
        "journey",
        "CAMPAIGN",
        "Affiliate",
        "journey-cross",
    ),
    *(
        "guarantee",
        "Affiliate-Guarantee",
        "guarantee affiliate",
        "loyalty campaign",
        "Été",
    ),
    *(
        "campaign affiliate",
        "journey, loyalty",
        'say "hi"\nloyalty',
        "x" * 3000 + "journey",
    ),
)
_CODES = (
    *(
        None,
        None,
        None,
        "",
        "NULL",
        "Null",
        "nan",
        " ",
        "SLIH9",
        " slih9",
        "ABCDE1",
        "abcde2",
    ),
    *(
        "AB",
        "abz",
        "ÉTÉ23A",
        "LOYAL-1",
        "JOURN-1",
        "BLANK7",
        "😀😀😀😀😀😀",
        "0042",
        "ｚ1",
    ),
)
_CAMPAIGNS = (
    None,
    None,
    "",
    "NA",
    "123",
    "0123",
    "۱۲۳",
    "12a",
    "1.0",
    "123\n",
    " 123",
    "brand",
)
_DISCOUNTS = (None, 0, 0, 100, 100, 250.5, -40, 0.01)
_VOUCHER_SHEET_ROWS = (
    ("ABCDE9", "journey"),
    ("abcde0", "campaign"),
    ("ab", "loyalty"),
    ("Été23", "Affiliate"),
    ("LOYAL", "loyalty campaign"),
    ("journ", None),
    ("JOURN", "Journey"),
    ("blank", "campaign"),
    ("BLANK", None),
    ("", "journey"),
    (None, "loyalty"),
    ("0042", ""),
    ("😀😀😀😀😀", "campaign"),
    ("PERS-", "campaign"),
)
_ACTION_CHANNEL_PAIRS = (
    *((f"buy {channel}", channel) for channel in LEDGER_CHANNELS),
    *(("buy sms", "sms"), ("draw", "pr"), ("draw", "adwords"), ("gift", "loyalty")),
    *(("shout", "SMS"), ("retainer", None), (None, "offline"), ("sum", "total")),
)
_BOUNDARY_DATES = (
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2023, 12, 20),
    date(2023, 12, 21),
)


def generate_messy_tables(seed: int = 1, size: int = 400) -> dict[str, list[dict]]:
    """Generate inputs with many nulls, duplicates, shared keys, boundary dates and malformed text."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_date() -> date:
        regular_date = date(2023, 5, 1) + timedelta(days=rng.randrange(240))
        return choice([regular_date, regular_date, choice(_BOUNDARY_DATES)])

    def make_order_time(as_text: bool) -> datetime | str | None:
        timestamp = datetime.combine(make_date(), datetime.min.time())
        timestamp += timedelta(minutes=choice([0, 0, 5, 10, 20, 21, 1430, 1439]))
        if not as_text:
            return choice([timestamp] * 12 + [None])
        invalid_values = [
            None,
            "",
            "2023-09-31 10:00:00",
            f"{timestamp:%d/%m/%Y}",
            "2023-8-5 1:00",
            "0000-01-01",
        ]
        return choice(
            [f"{timestamp:%Y-%m-%dT%H:%M:%S}.000+03:00", str(timestamp)] * 15
            + invalid_values
        )

    def make_order_row(vertical: str) -> dict:
        phone = f"{rng.randrange(size // 2):010d}"
        return make_export_row(
            vertical,
            order_id=choice(
                [f"{rng.randrange(size // 3):04d}"] * 8 + ["7", "007", None, "NULL"]
            ),
            order_time=make_order_time(VERTICALS[vertical].time_as_text),
            sales_channel=choice(
                ["Super_App"] * 9 + ["web_app", "Unknown", "super_app", None]
            ),
            status=choice(["issue-succeeded"] * 9 + ["FAILED", "failed", "None", None]),
            fulfilled=choice([True, True, False, None]),
            tag=choice(_TAGS),
            discount_code=choice(
                [choice(_CODES), choice(_CODES), f"PERS-{rng.randrange(size)}"]
            ),
            utm_campaign=choice(_CAMPAIGNS),
            discount=choice(_DISCOUNTS),
            units=choice([None, 0, -1, 1, 1, 2, 5]),
            empty_seat_fraction=choice([None, NAN, 0.0, 0.25, 1 / 3]),
            mobile=choice(
                ["0" + phone, "+999" + phone, phone, phone + " ", "12", "n/a", None]
            ),
            new_customer=choice([True, False, None]),
            export_date=choice(
                [make_date(), make_date(), date(2023, 8, 1), date(2024, 1, 2), None]
            ),
        )

    def make_ledger_row() -> dict:
        return {
            "spend_date": choice(
                [str(make_date())] * 20
                + [None, "", " 2023-08-01", "2023-09-31", "2023-08-01\n"]
            ),
            "product": choice([*LEDGER_PRODUCTS] * 3 + [None, "", "bus", "Train "]),
            "action_in_channels": choice(
                [*(action for action, _ in _ACTION_CHANNEL_PAIRS), "", "Buy sms"]
            ),
            "cost_tt": choice(
                ["1,200", "640.50", " 19,820 ", "-1,200", "0", "1,2,3.4"] * 4
                + [
                    None,
                    "",
                    ", ,",
                    "TBD",
                    "1.234",
                    "1e3",
                    "۱۲",
                    "1234567890123",
                    "5\n",
                    "\t5",
                ]
            ),
            "payee": choice(["Payee", "", None]),
            "team": choice(["growth", None]),
            "remark": choice([None, 'a "quoted",\nnote']),
        }

    def make_reported_orders_row() -> dict:
        return {
            "report_date": choice([make_date()] * 9 + [None]),
            "vertical": choice([*VERTICALS, "brand", "BUS", None]),
            "utm_campaign": choice(_CAMPAIGNS),
            "paid_orders": choice([None, 0, 1, 3, -1]),
            "extra_orders": choice([None, 2]),
            "extra_tickets": choice([None, NAN, 2.5]),
        }

    def make_plan_row() -> dict:
        month = date(2023, rng.randrange(5, 13), 1)
        channels = [
            *LEDGER_CHANNELS,
            "crm",
            "campaign",
            "cross_sell",
            "other",
            "total",
            "radio",
        ]
        other_months = [date(2023, 12, 1), date(2024, 2, 1), make_date(), None]
        return {
            "month_start": choice([month] * 5 + other_months),
            "vertical": choice([*LEDGER_PRODUCTS.values(), "tours", None]),
            "channel": choice([*channels, None]),
            "plan_spend": choice([None, NAN, 0.0, -50.0, 6405.0, 12000.0, 250000.25]),
            "plan_orders": choice([None, 0, 10]),
            "plan_tickets": choice([None, NAN, 0.0, 30.0]),
            "share_weight": choice([None, None, NAN, 0.0, 0.2]),
        }

    def make_order_value_row() -> dict:
        return {
            "vertical": choice([*VERTICALS, "BUS", None]),
            "order_id": choice(
                [f"{rng.randrange(size // 3):04d}"] * 8 + ["7", "", None, "NULL"]
            ),
            "revenue": choice([None, Decimal(900), Decimal(900), Decimal("-120.50")]),
            "margin": choice([None, Decimal(0), Decimal("77.77"), Decimal(-10)]),
        }

    def generate_with_duplicates(row_factory) -> list[dict]:
        rows = [row_factory() for _ in range(size)]
        rows += rng.choices(rows, k=size // 4)
        rng.shuffle(rows)
        return rows

    def add_row_pos_and_shuffle(rows: Rows) -> list[dict]:
        indexed_rows = [{"row_pos": 3 * n + 2, **row} for n, row in enumerate(rows)]
        return rng.sample(indexed_rows, len(indexed_rows))

    return {
        **{
            v.table: generate_with_duplicates(lambda v=v: make_order_row(v.name))
            for v in VERTICALS.values()
        },
        "spend_ledger": add_row_pos_and_shuffle(
            generate_with_duplicates(make_ledger_row)
        ),
        "voucher_codes": add_row_pos_and_shuffle(
            [{"discountcode": c, "discountcategory": t} for c, t in _VOUCHER_SHEET_ROWS]
        ),
        "channel_map": [
            {"action_in_channels": a, "channel_type": t}
            for a, t in _ACTION_CHANNEL_PAIRS
        ],
        "reported_orders": generate_with_duplicates(make_reported_orders_row),
        "marketing_plan": generate_with_duplicates(make_plan_row),
        "sales_history": _generate_messy_sales(rng),
        "order_values": generate_with_duplicates(make_order_value_row),
        "draft_plan": generate_with_duplicates(make_plan_row),
    }


def _generate_messy_sales(rng: random.Random) -> list[dict]:
    end_date = date(2023, 12, 20)

    def sample_units(n: int) -> float:
        return (
            20 + n // 9 + 3 * (n % 7) + rng.randrange(9) + rng.choice([0] * 25 + [120])
        )

    series_specs = {
        ("hotel", 1): (range(100), sample_units),
        ("hotel", 2): (range(14), sample_units),
        ("hotel", 3): (range(13), sample_units),
        ("hotel", 4): (range(45, 120), sample_units),
        ("hotel", None): (range(30), sample_units),
        ("flight", 1): (range(234), lambda n: sample_units(n) / 3),
        ("flight", 2): (range(200, 234), sample_units),
        ("flight", 3): (range(30), lambda n: 7.0),
        ("bus", 1): ([n for n in range(110) if n != 25], sample_units),
        ("bus", 2): (range(20), sample_units),
        ("int_flight", 1): (range(40), lambda n: 0.0),
        ("Inthotel", 1): (range(0, 210, 7), sample_units),
        ("train", 1): (range(90), sample_units),
        ("train", 2): (range(35), lambda n: 3.0 * n),
        ("train", 3): (range(60), lambda n: rng.choice([None, NAN, -2.0, 4.0, 9.0])),
        ("train", 4): ([3], sample_units),
        ("tours", 1): (range(21), sample_units),
        (None, 1): (range(20), sample_units),
    }
    rows = [
        {
            "vertical": v,
            "market_id": m,
            "sale_date": end_date - timedelta(days=n),
            "units": units_fn(n),
        }
        for (v, m), (days_back, units_fn) in series_specs.items()
        for n in days_back
    ]
    rows += [row for row in rng.choices(rows, k=60) if row["market_id"] == 1]
    rows += [
        {"vertical": v, "market_id": 1, "units": 5.0} for v in ("hotel", "undated")
    ]
    return rng.sample(rows, len(rows))
