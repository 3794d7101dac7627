"""Layout of the actuals report: its fixed lines and the cells populated on each."""

from dataclasses import dataclass
from typing import NamedTuple

TOTAL = "total"

# The report shows organic orders under this name.
ORGANIC_LINE = "other"

# Maps ledger product names to verticals.
LEDGER_PRODUCTS = {
    "Domestic Hotel": "hotel",
    "Domestic Flight": "flight",
    "Bus": "bus",
    "Int. Flight": "int_flight",
    "Int. Hotel": "Inthotel",
    "Train": "train",
    "Brand": "brand",
}

# One ledger currency unit equals ten report currency units.
LEDGER_MONEY_FACTOR = 10

VOUCHER_CHANNELS = (
    "loyalty",
    "crm",
    "campaign",
    "affiliate",
    "cross_sell",
    "other_voucher",
)
PERFORMANCE_CHANNELS = ("adwords", *VOUCHER_CHANNELS)
NON_PERFORMANCE_CHANNELS = ("pr", "sms", "social", "display", "seo", "offline")
SELLING_CHANNELS = (*PERFORMANCE_CHANNELS, ORGANIC_LINE)

# Channels whose ledger spend is reported. Affiliate also has voucher spend.
LEDGER_CHANNELS = ("adwords", "affiliate", *NON_PERFORMANCE_CHANNELS)

# The two display orders for the lines in a block.
_STANDARD_CHANNEL_ORDER = (*SELLING_CHANNELS, *NON_PERFORMANCE_CHANNELS, TOTAL)
_SHORT_CHANNEL_ORDER = (
    "adwords",
    "loyalty",
    "crm",
    "campaign",
    "affiliate",
    "other_voucher",
    "display",
    "sms",
    "seo",
    "pr",
    "social",
    ORGANIC_LINE,
    TOTAL,
    "offline",
)


@dataclass(frozen=True)
class ReportBlock:
    """Report layout for one vertical.

    Attributes:
        channels: Lines in display order.
        blank: Lines with all metrics left empty.
        spend_only: Lines that show spend and leave orders, units and ratios empty.
        paid_units_from_sample: Whether paid-search units are estimated from the shop's own
            sample of paid-search orders instead of the vertical's average order.
        online_unit_costs: Whether unit costs on the total line exclude offline spend.
        unknown_units_are_zero: Whether paid-search units that cannot be estimated show as 0.
    """

    vertical: str
    channels: tuple[str, ...] = _STANDARD_CHANNEL_ORDER
    blank: tuple[str, ...] = ("cross_sell",)
    spend_only: tuple[str, ...] = ("offline",)
    paid_units_from_sample: bool = False
    online_unit_costs: bool = False
    unknown_units_are_zero: bool = False


REPORT_BLOCKS = (
    ReportBlock("hotel", blank=(), paid_units_from_sample=True, online_unit_costs=True),
    ReportBlock("flight", paid_units_from_sample=True, online_unit_costs=True),
    ReportBlock("bus"),
    ReportBlock("int_flight"),
    ReportBlock("Inthotel"),
    ReportBlock(
        "train", _SHORT_CHANNEL_ORDER, spend_only=(), unknown_units_are_zero=True
    ),
    ReportBlock(
        "brand",
        _SHORT_CHANNEL_ORDER,
        blank=PERFORMANCE_CHANNELS,
        spend_only=_SHORT_CHANNEL_ORDER,
    ),
)


class ReportLine(NamedTuple):
    """One row of the report."""

    row_no: int
    vertical: str
    channel: str
    shows_spend: bool
    shows_sales: bool


def _build_report_lines() -> tuple[ReportLine, ...]:
    lines: list[ReportLine] = []
    for block in REPORT_BLOCKS:
        for channel in block.channels:
            shows_spend = channel not in block.blank
            shows_sales = shows_spend and channel not in block.spend_only
            lines.append(
                ReportLine(
                    len(lines) + 1, block.vertical, channel, shows_spend, shows_sales
                )
            )
    return tuple(lines)


REPORT_LINES = _build_report_lines()
SELLING_LINES = tuple(
    line
    for line in REPORT_LINES
    if line.shows_sales and line.channel in SELLING_CHANNELS
)
PERFORMANCE_LINES = tuple(
    line for line in SELLING_LINES if line.channel in PERFORMANCE_CHANNELS
)
SPENDING_LINES = tuple(
    line for line in REPORT_LINES if line.shows_spend and line.channel != TOTAL
)
LEDGER_LINES = tuple(line for line in SPENDING_LINES if line.channel in LEDGER_CHANNELS)
