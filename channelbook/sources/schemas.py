"""Input schemas: the required columns and their data types."""

from collections.abc import Iterable, Mapping

from channelbook.settings.verticals import Vertical

Schema = Mapping[str, str]

# Fields that every job reads from an order export, if the vertical has them.
CORE_FIELDS: Schema = {
    "order_id": "string",
    "order_time": "timestamp_ntz",
    "sales_channel": "string",
    "status": "string",
    "tag": "string",
    "discount_code": "string",
    "utm_campaign": "string",
    "discount": "decimal(18,2)",
    "units": "double",
    "empty_seat_fraction": "double",
}

# Fields that only some jobs require. An export without them is still valid for the other jobs.
DETAIL_FIELDS: Schema = {
    "fulfilled": "boolean",
    "mobile": "string",
    "new_customer": "boolean",
    "export_date": "date",
}

SPEND_LEDGER_SCHEMA: Schema = {
    "row_pos": "bigint",
    "spend_date": "string",
    "product": "string",
    "action_in_channels": "string",
    "cost_tt": "string",
    "payee": "string",
    "team": "string",
}

VOUCHER_CODES_SCHEMA: Schema = {
    "row_pos": "bigint",
    "discountcode": "string",
    "discountcategory": "string",
}

CHANNEL_MAP_SCHEMA: Schema = {"action_in_channels": "string", "channel_type": "string"}

PAID_ORDERS_SCHEMA: Schema = {
    "report_date": "date",
    "vertical": "string",
    "paid_orders": "bigint",
}

CAMPAIGN_ORDERS_SCHEMA: Schema = {**PAID_ORDERS_SCHEMA, "utm_campaign": "string"}

TELEPHONE_SALES_SCHEMA: Schema = {
    "report_date": "date",
    "vertical": "string",
    "extra_orders": "bigint",
    "extra_tickets": "double",
}

SALES_HISTORY_SCHEMA: Schema = {
    "vertical": "string",
    "market_id": "bigint",
    "sale_date": "date",
    "units": "double",
}

MARKETING_PLAN_SCHEMA: Schema = {
    "month_start": "date",
    "vertical": "string",
    "channel": "string",
    "plan_spend": "double",
    "plan_orders": "bigint",
    "plan_tickets": "double",
    "share_weight": "double",
}

ORDER_VALUES_SCHEMA: Schema = {
    "vertical": "string",
    "order_id": "string",
    "revenue": "decimal(18,2)",
    "margin": "decimal(18,2)",
}

# Alternative headers used in manually maintained files.
HEADER_ALIASES = {"spend_date": "date", "reference_no": "refrence_no"}

# Sentinel market id for a series that covers an entire vertical.
ALL_MARKETS_ID = 0


def order_fields(vertical: Vertical, details: Iterable[str] = ()) -> Schema:
    """Return the core and requested detail fields, with the types this vertical exports."""
    all_fields = {**CORE_FIELDS, **DETAIL_FIELDS}
    fields = {name: all_fields[name] for name in (*CORE_FIELDS, *details)}
    if vertical.time_as_text:
        fields["order_time"] = "string"
    return fields


def export_schema(vertical: Vertical, details: Iterable[str] = ()) -> Schema:
    """Return the schema of the core and requested detail fields, keyed by source column name."""
    return {
        vertical.columns[field]: dtype
        for field, dtype in order_fields(vertical, details).items()
        if field in vertical.columns
    }


def optional_columns(vertical: Vertical, details: Iterable[str] = ()) -> list[str]:
    """Return the source columns that no filter or rule uses, excluding those in ``details``."""
    rules = (*vertical.rules, *vertical.paid_sample)
    field_usage = {
        "sales_channel": bool(vertical.storefronts),
        "status": (vertical.required_status, vertical.rejected_status) != (None, None),
        "utm_campaign": any(rule.numeric_campaign is not None for rule in rules),
    }
    unused_fields = (
        field
        for field, is_used in field_usage.items()
        if not is_used and field not in details
    )
    return [
        vertical.columns[field] for field in unused_fields if field in vertical.columns
    ]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
