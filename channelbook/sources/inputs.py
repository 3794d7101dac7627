"""Reader for the exports, sheets and settings in an input directory."""

import json
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from channelbook.errors import InputError
from channelbook.session import run_concurrently
from channelbook.settings.verticals import VERTICALS, Vertical, apply_overrides
from channelbook.sources import schemas
from channelbook.sources.feeds import Feed, read_stream
from channelbook.sources.folders import Folder
from channelbook.sources.readers import (
    TablePart,
    read_csv_parts,
    infer_date_pattern,
    read_parquet_parts,
    read_daily_sales,
    read_sheet_export,
    select_columns,
)

SETTINGS_FILE = "verticals.json"
DATE_PATTERNS_FILE = "date_patterns.json"
DAILY_SALES_FOLDER = "daily_sales"

# The ledger's entries are in the sheet's first six columns.
LEDGER_COLUMN_COUNT = 6

# Tables that are read as static DataFrames even when the others are streamed.
LOOKUP_TABLES = ("voucher_codes", "channel_map", "marketing_plan")


class InputReader:
    """Reads each table from a ``NAME.parquet`` or ``NAME.csv`` file or directory and applies its schema.

    If ``feed`` is given, non-lookup tables are read as streams. An optional ``date_patterns.json`` in
    the directory maps tables to date formats, for example ``{"sales_history": "d/M/yy"}``.

    Attributes:
        verticals: The default settings, with any overrides from the directory's ``verticals.json``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, feed: Feed | None = None
    ) -> None:
        self.spark = spark
        self._feed = feed
        self._folder = Folder(spark, input_dir)
        self._entries = set(self._folder.names())
        self.verticals: Mapping[str, Vertical] = VERTICALS
        if SETTINGS_FILE in self._entries:
            self.verticals = apply_overrides(
                json.loads(self._folder.read_text(SETTINGS_FILE))
            )
        self._date_patterns: Mapping[str, str] = {}
        if DATE_PATTERNS_FILE in self._entries:
            self._date_patterns = json.loads(self._folder.read_text(DATE_PATTERNS_FILE))

    def order_export(
        self, vertical: Vertical, details: Collection[str] = ()
    ) -> DataFrame:
        """Read a vertical's order export, keeping its source column names."""
        return self._table(
            vertical.table,
            schemas.export_schema(vertical, details),
            schemas.optional_columns(vertical, details),
            time_pattern=vertical.time_pattern,
        )

    def spend_ledger(self) -> DataFrame:
        """Read the manually maintained sheet of non-voucher spend as strings."""
        return self._table(
            "spend_ledger",
            schemas.SPEND_LEDGER_SCHEMA,
            ("payee", "team"),
            LEDGER_COLUMN_COUNT,
        )

    def voucher_codes(self) -> DataFrame:
        """Read the manually maintained sheet that maps code families to tags, as strings."""
        return self._table("voucher_codes", schemas.VOUCHER_CODES_SCHEMA)

    def channel_map(self) -> DataFrame:
        """Read the mapping from ledger action to channel type."""
        return self._table("channel_map", schemas.CHANNEL_MAP_SCHEMA)

    def paid_orders(self) -> DataFrame:
        """Read the paid-search order counts reported by the ad platform."""
        return self._table("reported_orders", schemas.PAID_ORDERS_SCHEMA)

    def campaign_orders(self) -> DataFrame:
        """Read the ad platform's order counts with their campaigns."""
        return self._table("reported_orders", schemas.CAMPAIGN_ORDERS_SCHEMA)

    def telephone_sales(self) -> DataFrame:
        """Read telephone orders and tickets, which are not included in the exports."""
        return self._table("reported_orders", schemas.TELEPHONE_SALES_SCHEMA)

    def marketing_plan(self) -> DataFrame:
        """Read the monthly targets for each report line."""
        return self._table("marketing_plan", schemas.MARKETING_PLAN_SCHEMA)

    def draft_plan(self) -> DataFrame:
        """Read the draft targets for the months after the marketing plan ends."""
        return self._table("draft_plan", schemas.MARKETING_PLAN_SCHEMA)

    def order_values(self) -> DataFrame:
        """Read Finance's revenue and margin entries, which are additive per order."""
        return self._table("order_values", schemas.ORDER_VALUES_SCHEMA)

    def sales_history(self) -> DataFrame:
        """Read daily sales from the ``sales_history`` table, falling back to one CSV per vertical."""
        if self._find("sales_history") or DAILY_SALES_FOLDER not in self._entries:
            return self._table("sales_history", schemas.SALES_HISTORY_SCHEMA)
        folder = Folder(self.spark, self._folder.child(DAILY_SALES_FOLDER))
        names = [
            entry.removesuffix(".csv")
            for entry in folder.names()
            if entry.endswith(".csv")
        ]
        if not names:
            raise InputError(f"{folder.path} holds no CSV files")
        read_tasks = [partial(self._daily_sales_file, folder, name) for name in names]
        return reduce(DataFrame.unionByName, run_concurrently(self.spark, *read_tasks))

    def _daily_sales_file(self, folder: Folder, name: str) -> DataFrame:
        vertical = self.verticals.get(name)
        headers = vertical.sales_headers if vertical else ("sale_date", "units")
        pattern = self._date_patterns.get(f"{DAILY_SALES_FOLDER}/{name}")
        pattern = pattern or self._date_patterns.get("sales_history")
        return read_daily_sales(
            self.spark, folder.child(f"{name}.csv"), name, *headers, pattern
        )

    def _table(
        self,
        name: str,
        schema: schemas.Schema,
        optional: Collection[str] = (),
        column_count: int | None = None,
        time_pattern: str | None = None,
    ) -> DataFrame:
        parts = self._open(name, schema, optional, column_count)
        date_pattern = self._date_patterns.get(name)
        if "sale_date" in schema:
            date_pattern = date_pattern or infer_date_pattern(parts, "sale_date", name)
        patterns_by_type = {"date": date_pattern, "timestamp_ntz": time_pattern}
        patterns = {
            column: patterns_by_type.get(data_type)
            for column, data_type in schema.items()
        }
        return select_columns(parts, schema, name, dict.fromkeys(optional), patterns)

    def _find(self, name: str) -> str | None:
        entries = (
            entry
            for entry in (f"{name}.parquet", f"{name}.csv")
            if entry in self._entries
        )
        return next(map(self._folder.child, entries), None)

    def _path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise InputError(
                f"{self._folder.path} has neither {name}.parquet nor {name}.csv"
            )
        return path

    def _open(
        self,
        name: str,
        schema: schemas.Schema,
        optional: Collection[str],
        column_count: int | None,
    ) -> list[TablePart]:
        if self._feed and name not in LOOKUP_TABLES:
            landing_reader = InputReader(
                self.spark, self._feed.arrivals_dir or self._folder.path
            )
            return [
                read_stream(
                    self.spark, landing_reader._path(name), schema, self._feed, optional
                )
            ]
        path = self._path(name)
        if path.endswith(".parquet"):
            return read_parquet_parts(self.spark, path)
        if "row_pos" in schema:
            return read_sheet_export(self.spark, path, column_count)
        return read_csv_parts(self.spark, path)
