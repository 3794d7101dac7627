"""Helpers for building the inputs of hand-calculated test cases. All values are synthetic."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from channelbook.settings.layout import LEDGER_CHANNELS
from channelbook.settings.verticals import VERTICALS
from tests.shop_data import make_export_row, write_inputs


def date_in_2023(month_day: str) -> date:
    """Parse an ``MM-DD`` string as a date in 2023."""
    return date.fromisoformat(f"2023-{month_day}")


class InputBuilder:
    """Builds an input directory row by row. Each channel type has an action of the same name."""

    def __init__(self, input_dir: Path) -> None:
        self._folder = input_dir
        self._tables = defaultdict(list)
        for channel in LEDGER_CHANNELS:
            self.add("channel_map", action_in_channels=channel, channel_type=channel)

    def add(self, table: str, **fields: object) -> None:
        """Append a row to any table. Sheet rows get a ``row_pos`` in insertion order."""
        self._tables[table].append({"row_pos": len(self._tables[table]) + 1, **fields})

    def order(
        self,
        vertical,
        order_id,
        ordered_at="07-10",
        code=None,
        tag=None,
        discount=None,
        **fields,
    ):
        """Add a successful one-unit consumer sale; ``fields`` overrides these defaults."""
        order_time = ordered_at and f"2023-{ordered_at}"
        if order_time and not VERTICALS[vertical].time_as_text:
            order_time = datetime.fromisoformat(order_time)
        defaults = {
            "sales_channel": "Super_App",
            "status": "issue-succeeded",
            "units": 1,
        }
        values = {
            "order_id": order_id,
            "order_time": order_time,
            "discount_code": code,
            "tag": tag,
        }
        row = make_export_row(vertical, **defaults | values | fields, discount=discount)
        self.add(VERTICALS[vertical].table, **row)

    def spend(self, product, action, cost, month_day="07-10", **fields):
        """Add a spend ledger entry. Reports multiply its cost by 10."""
        entry = {"product": product, "action_in_channels": action, "cost_tt": cost}
        self.add("spend_ledger", spend_date=f"2023-{month_day}", **entry, **fields)

    def reported(self, vertical, month_day="07-10", **counts):
        """Add counts reported by the ad platform or phone sales."""
        self.add(
            "reported_orders",
            vertical=vertical,
            report_date=date_in_2023(month_day),
            **counts,
        )

    def sheet(self, *rows):
        """Add ``(code, category)`` rows to the voucher code sheet."""
        for code, category in rows:
            self.add("voucher_codes", discountcode=code, discountcategory=category)

    def sales(self, vertical, market, start_date, units, every=1):
        """Add a sales series with one value per ``every`` days; None leaves a gap."""
        for step, units_sold in enumerate(units):
            if units_sold is not None:
                sale_date = date_in_2023(start_date) + timedelta(step * every)
                series_key = {"vertical": vertical, "market_id": market}
                self.add(
                    "sales_history", **series_key, sale_date=sale_date, units=units_sold
                )

    def plan(self, vertical, channel, month="07-01", table="marketing_plan", **targets):
        """Add a marketing plan row to ``table``."""
        self.add(
            table,
            month_start=date_in_2023(month),
            vertical=vertical,
            channel=channel,
            **targets,
        )

    def value(self, vertical, order_id, revenue, margin):
        """Add a finance entry with revenue and margin for an order."""
        amounts = {"revenue": Decimal(revenue), "margin": Decimal(margin)}
        self.add("order_values", vertical=vertical, order_id=order_id, **amounts)

    def write(self) -> str:
        """Write the current tables to the input directory and return its path."""
        return write_inputs(self._folder, **self._tables)
