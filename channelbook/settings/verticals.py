"""Export formats and channel attribution rules for each product line ("vertical").

All differences between verticals are defined here as configuration, so they can share one pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from channelbook.errors import InputError

ORGANIC = "organic"
PAID_SEARCH = "adwords"

# All channels that an order can be attributed to, in alphabetical order.
LABELS = (
    PAID_SEARCH,
    "affiliate",
    "campaign",
    "crm",
    "cross_sell",
    "guarantee_adwords",
    "guarantee_affiliate",
    "guarantee_organic",
    "loyalty",
    ORGANIC,
    "other_voucher",
)

# Voucher codes with the same five-character prefix belong to one family.
CODE_FAMILY_LENGTH = 5


@dataclass(frozen=True)
class AttributionRule:
    """Assigns ``label`` to rows that meet all specified conditions. Matching is case-insensitive."""

    label: str
    tag_has: str | None = None
    tag_lacks: str | None = None
    code_starts: str | None = None
    has_code: bool | None = None
    has_discount: bool | None = None
    numeric_campaign: bool | None = None

    def __post_init__(self) -> None:
        if self.label not in LABELS:
            raise InputError(
                f"Unknown label {self.label!r}; choose from {', '.join(LABELS)}"
            )


@dataclass(frozen=True)
class Vertical:
    """Configuration for one product line.

    Attributes:
        name: The vertical's name in all outputs.
        table: The name of its order export in the input directory.
        columns: Maps each available field to its source column in the export.
        rules: Evaluated in order; the first match labels the row, and unmatched rows are organic.
        sales_headers: The date and value headers of its daily sales file.
        paid_sample: Rows matching any of these rules form the shop's own paid-search order sample.
        storefronts: The consumer storefronts to keep; empty keeps all rows.
        required_status: The only status to keep.
        rejected_status: A status to drop. Rows with a null status are kept.
        requires_order_id: Whether rows without an order id are dropped.
        ticket_rows: Whether the export has one row per ticket, each repeating the order-level discount.
        time_as_text: Whether the order time is a string that starts with the date.
        time_pattern: The Spark datetime pattern for non-ISO order times in a CSV export.
        tags_from_sheet: Whether tags come from the voucher code sheet.
        money_factor: Multiplier that converts the export's discounts to the report's currency unit.
        missing_discount_is_zero: Whether a missing discount is read as 0.
        legacy_date_mode: How legacy reports filter this vertical to a period.
        history_start: Sales before this date are excluded from forecasts.
        whole_units: Whether projections are truncated to whole units.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    rules: tuple[AttributionRule, ...]
    sales_headers: tuple[str, str]
    paid_sample: tuple[AttributionRule, ...] = ()
    storefronts: tuple[str, ...] = ()
    required_status: str | None = None
    rejected_status: str | None = None
    requires_order_id: bool = False
    ticket_rows: bool = False
    time_as_text: bool = False
    time_pattern: str | None = None
    tags_from_sheet: bool = False
    money_factor: int = 1
    missing_discount_is_zero: bool = False
    legacy_date_mode: str = "day"
    history_start: date | None = None
    whole_units: bool = False


# Rules shared by international flights and trains, in order of precedence.
_TICKET_RULES = (
    AttributionRule(ORGANIC, has_code=False),
    AttributionRule("loyalty", tag_has="loyalty"),
    AttributionRule("campaign", tag_has="campaign"),
    AttributionRule("affiliate", tag_has="affiliate"),
    AttributionRule("crm", tag_has="journey"),
    AttributionRule("other_voucher", has_code=True),
)

# Each vertical's export columns, tag keywords, sales file headers, storefronts and statuses.
HOTEL = Vertical(
    name="hotel",
    table="hotel_bookings",
    columns={
        "order_id": "booking_id",
        "order_time": "registered_date",
        "sales_channel": "channel",
        "fulfilled": "fulfilled",
        "tag": "tag",
        "discount_code": "discount_code",
        "utm_campaign": "utm_campaign",
        "discount": "discount_code_value",
        "units": "room_nights",
        "mobile": "mobile",
        "export_date": "export_date",
    },
    rules=(
        AttributionRule("guarantee_affiliate", tag_has="affiliate-guarantee"),
        AttributionRule("affiliate", tag_has="affiliate"),
        AttributionRule(
            "guarantee_adwords", tag_has="guarantee", numeric_campaign=True
        ),
        AttributionRule("guarantee_organic", tag_has="guarantee"),
        AttributionRule("cross_sell", tag_has="cross"),
        AttributionRule("campaign", tag_has="campaign"),
        AttributionRule("crm", tag_has="journey"),
        AttributionRule("loyalty", tag_has="loyalty"),
        AttributionRule("other_voucher", has_code=True),
    ),
    sales_headers=("Registered Date", "Sum of New Etl Room Nights"),
    paid_sample=(
        AttributionRule(PAID_SEARCH, numeric_campaign=True, has_code=False),
        AttributionRule(
            PAID_SEARCH,
            numeric_campaign=True,
            tag_has="guarantee",
            tag_lacks="affiliate-guarantee",
        ),
    ),
    storefronts=(
        "B2C - Domestic",
        "Super_App",
        "AP",
        "Mobile_App",
        "web_app",
        "Carrier_App",
        "Telesales",
    ),
    money_factor=10,
    legacy_date_mode="instant",
)

FLIGHT = Vertical(
    name="flight",
    table="flight_invoices",
    columns={
        "order_id": "invoice_id",
        "order_time": "created_date",
        "sales_channel": "channel",
        "status": "invoice_status",
        "tag": "discount_code_tag",
        "discount_code": "discount_code",
        "utm_campaign": "utm_campaign",
        "discount": "discount_amount",
        "units": "ticket_count",
        "mobile": "mobile",
        "new_customer": "is_new_user_total",
        "export_date": "export_date",
    },
    rules=(
        AttributionRule("affiliate", tag_has="affiliate"),
        AttributionRule("campaign", tag_has="campaign"),
        AttributionRule("crm", tag_has="journey"),
        AttributionRule("loyalty", tag_has="loyalty"),
        AttributionRule("other_voucher", has_code=True),
    ),
    sales_headers=("Paid Date", "Distinct values of Ticket ID"),
    paid_sample=(AttributionRule(PAID_SEARCH, numeric_campaign=True),),
    storefronts=("Super_App", "Mobile_App", "Website", "Carrier_App", "Unknown"),
    required_status="issue-succeeded",
    legacy_date_mode="instant",
    history_start=date(2023, 6, 7),
    whole_units=True,
)

BUS = Vertical(
    name="bus",
    table="bus_bookings",
    columns={
        "order_id": "book_id",
        "order_time": "pay_at",
        "status": "ticket_status",
        "tag": "discount_code_tag",
        "discount_code": "discount_code",
        "utm_campaign": "utm_tag",
        "discount": "discount_amount",
        "units": "number_of_seats_per_book",
        "export_date": "export_date",
    },
    rules=(AttributionRule(ORGANIC, has_code=False), *FLIGHT.rules),
    sales_headers=("Pay At", "Sum of Number Of Seats Per Book"),
    rejected_status="FAILED",
    legacy_date_mode="off",
)

INT_FLIGHT = Vertical(
    name="int_flight",
    table="int_flight_tickets",
    columns={
        "order_id": "reference_no",
        "order_time": "booking_date",
        "tag": "discount_code_tag",
        "discount_code": "discount_name",
        "discount": "order_voucher_amount",
        "mobile": "phone_number",
        "export_date": "export_date",
    },
    rules=_TICKET_RULES,
    sales_headers=("Booking Date", "Count"),
    requires_order_id=True,
    ticket_rows=True,
    legacy_date_mode="off",
)

INT_HOTEL = Vertical(
    name="Inthotel",
    table="int_hotel_bookings",
    columns={
        "order_id": "booking_id",
        "order_time": "registered_date",
        "sales_channel": "channel",
        "fulfilled": "fulfilled",
        "tag": "tag",
        "discount_code": "discount_code",
        "discount": "discount_value",
        "units": "room_nights",
        "mobile": "mobile",
        "export_date": "export_date",
    },
    rules=(
        AttributionRule(ORGANIC, has_discount=False),
        AttributionRule("affiliate", tag_has="affiliate"),
        AttributionRule("campaign", tag_has="campaign"),
        AttributionRule("crm", tag_has="journey"),
        AttributionRule("loyalty", code_starts="slih"),
        AttributionRule("other_voucher", has_code=True),
    ),
    sales_headers=("Registered Date", "Sum of Room Nights"),
    legacy_date_mode="off",
)

TRAIN = Vertical(
    name="train",
    table="train_tickets",
    columns={
        "order_id": "order_id",
        "order_time": "paid_at",
        "discount_code": "discount_code",
        "discount": "discount_price",
        "empty_seat_fraction": "empty_seat_fraction_per_route",
        "mobile": "mobile_number",
        "export_date": "export_date",
    },
    rules=_TICKET_RULES,
    sales_headers=("Paid At", "count_seat"),
    ticket_rows=True,
    time_as_text=True,
    tags_from_sheet=True,
    missing_discount_is_zero=True,
    legacy_date_mode="text",
)

VERTICALS: Mapping[str, Vertical] = {
    vertical.name: vertical
    for vertical in (HOTEL, FLIGHT, BUS, INT_FLIGHT, INT_HOTEL, TRAIN)
}


def apply_overrides(overrides: Mapping[str, Mapping[str, Any]]) -> dict[str, Vertical]:
    """Return the default verticals with attribute overrides from JSON applied.

    ``columns`` is merged with the default mapping; any other overridden attribute is replaced.
    """
    verticals = dict(VERTICALS)
    for name, changes in overrides.items():
        if name not in verticals:
            raise InputError(f"Settings name the unknown vertical {name!r}")
        defaults = verticals[name]
        try:
            coerced = {
                key: _coerce_override(defaults, key, value)
                for key, value in changes.items()
            }
            verticals[name] = replace(defaults, **coerced)
        except (TypeError, ValueError) as error:
            raise InputError(f"Bad settings for {name}: {error}") from error
    return verticals


def _coerce_override(defaults: Vertical, key: str, value: Any) -> Any:
    if key == "name":
        raise ValueError("a vertical cannot be renamed")
    if key == "columns":
        return {**defaults.columns, **value}
    if key in ("rules", "paid_sample"):
        return tuple(AttributionRule(**rule) for rule in value)
    if key == "history_start" and value is not None:
        return date.fromisoformat(value)
    return tuple(value) if isinstance(value, list) else value
