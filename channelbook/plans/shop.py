"""Prepared input DataFrames shared by most jobs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.forecasting.projection import project_period_total
from channelbook.forecasting.series import (
    build_daily_series,
    pack_series,
    build_vertical_series,
)
from channelbook.functions.sql import literal
from channelbook.operators.attribution import attribute_export
from channelbook.operators.facts import all_facts, reportable_facts
from channelbook.operators.frames import union_by_name
from channelbook.operators.report import period_report
from channelbook.operators.spend import clean_spend
from channelbook.session import run_concurrently
from channelbook.settings.periods import Period
from channelbook.settings.verticals import Vertical
from channelbook.sources.inputs import InputReader


class ShopDataset(InputReader):
    """Lazily evaluated views of the cleaned data in an input directory.

    Methods that accept vertical names default to all verticals. ``details`` lists optional
    export columns to include.
    """

    def facts(self, *vertical_names: str, details: Sequence[str] = ()) -> DataFrame:
        """Return one fact per export row, unfiltered."""
        return self._stacked(all_facts, vertical_names, details)

    def reportable(
        self, *vertical_names: str, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return the facts included in reports, without channel attribution."""
        return self._stacked(reportable_facts, vertical_names, details)

    def attributed(
        self, *vertical_names: str, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return the facts included in reports, with channel attribution."""

        def attribute_channels(
            export: DataFrame, vertical: Vertical, details: Sequence[str]
        ) -> DataFrame:
            voucher_codes = self.voucher_codes() if vertical.tags_from_sheet else None
            return attribute_export(export, vertical, voucher_codes, details)

        return self._stacked(attribute_channels, vertical_names, details)

    def verticals_with(self, column: str) -> list[str]:
        """Return the names of the verticals whose export includes the column."""
        return [
            name
            for name, vertical in self.verticals.items()
            if column in vertical.columns
        ]

    def purchases(self, *vertical_names: str, details: Sequence[str] = ()) -> DataFrame:
        """Return attributed facts with a non-null customer mobile number and order date."""
        selected_verticals = vertical_names or self.verticals_with("mobile")
        facts = self.attributed(*selected_verticals, details=["mobile", *details])
        return facts.filter("mobile IS NOT NULL AND order_date IS NOT NULL")

    def spend(self) -> DataFrame:
        """Return typed ledger spend for all dates."""
        return clean_spend(self.spend_ledger(), self.channel_map())

    def report_sources(
        self, *vertical_names: str, details: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Return attributed facts, spend and the ad platform's order counts."""
        load_facts = partial(self.attributed, *vertical_names, details=details)
        return run_concurrently(self.spark, load_facts, self.spend, self.paid_orders)

    def report(self, period: Period, *vertical_names: str) -> DataFrame:
        """Build the actuals report for the period."""
        return period_report(
            self.spark,
            period,
            *self.report_sources(*vertical_names),
            verticals=vertical_names,
        )

    def sales_until(self, end: date | None) -> DataFrame:
        """Return the sales history, filtered to dates on or before ``end`` if given."""
        sales = self.sales_history()
        return sales.filter(f"sale_date <= {literal(end)}") if end else sales

    def market_series(self, end: date | None = None) -> DataFrame:
        """Return daily sales per market, omitting history that is excluded from forecasts."""
        return build_daily_series(self.sales_until(end), self.verticals.values())

    def market_projections(
        self, start: date, horizon: int, end: date | None = None
    ) -> DataFrame:
        """Project period-end units for each market."""
        packed_series = pack_series(self.market_series(end))
        return project_period_total(
            packed_series, start, horizon, self.verticals.values()
        )

    def vertical_projections(
        self, start: date, horizon: int, fill: bool = False, end: date | None = None
    ) -> DataFrame:
        """Project period-end units for each vertical; ``fill`` zero-fills missing dates."""
        daily_series = build_vertical_series(
            self.sales_until(end), self.verticals.values(), fill
        )
        packed_series = pack_series(daily_series, ["vertical"])
        return project_period_total(
            packed_series, start, horizon, self.verticals.values()
        )

    def _stacked(
        self,
        transform: Callable[[DataFrame, Vertical, Sequence[str]], DataFrame],
        vertical_names: Sequence[str],
        details: Sequence[str],
    ) -> DataFrame:
        def load_vertical(name: str) -> DataFrame:
            if name not in self.verticals:
                raise InputError(
                    f"Unknown vertical {name!r}; choose from {list(self.verticals)}"
                )
            vertical = self.verticals[name]
            return transform(self.order_export(vertical, details), vertical, details)

        tasks = [
            partial(load_vertical, name) for name in vertical_names or self.verticals
        ]
        return union_by_name(run_concurrently(self.spark, *tasks))
