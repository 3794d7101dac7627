"""Detect whether a delivery is new, changed or a duplicate.

A stored table's ``notes`` metadata records the count and an order-independent hash of the merged
rows for each vertical and export date. It grows with the number of dates, not the number of rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.functions.sql import is_in
from channelbook.operators.frames import aggregate
from channelbook.sources.stored import VersionedTable

CHANGED_DAY_CHOICES = ("refuse", "add", "replace")

_UNDATED = "undated"
_DAY_KEY = f"concat(vertical, ' ', coalesce(string(export_date), '{_UNDATED}'))"


class DeliveryCheckResult(NamedTuple):
    """SQL predicates for new rows and replaced stored rows, plus the fingerprints to record."""

    is_new: str
    is_replaced: str
    notes: dict[str, list[str]]


def fingerprint_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Build the ``fact_rows`` and ``content_hash`` aggregates, additive over any partitioning."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return {
        "fact_rows": "count(*)",
        "content_hash": f"sum(CAST(xxhash64({hash_inputs}) AS decimal(19)))",
    }


def check_delivery(
    table: VersionedTable, fingerprints: DataFrame, changed_days: str
) -> DeliveryCheckResult:
    """Compare a delivery's fingerprints with the stored ones, by ``vertical`` and ``export_date``.

    A day already merged with identical rows is a duplicate. Rows without an export date belong
    to no day, so a different set of them is always added. If an export date is redelivered with
    different rows, ``changed_days`` controls whether to ``refuse`` the delivery, ``add`` the rows
    or ``replace`` that day's existing rows.
    """
    if changed_days not in CHANGED_DAY_CHOICES:
        raise InputError(
            f"changed_days must be one of {', '.join(CHANGED_DAY_CHOICES)}"
        )
    fingerprint_expr = "concat(sum(fact_rows), ':', sum(content_hash))"
    days = aggregate(
        fingerprints, [f"{_DAY_KEY} AS day"], fingerprint=fingerprint_expr
    ).collect()
    unseen = {
        day: fingerprint
        for day, fingerprint in sorted(days)
        if fingerprint not in table.notes.get(day, ())
    }
    changed = [
        day for day in unseen if day in table.notes and not day.endswith(_UNDATED)
    ]
    if changed and changed_days == "refuse":
        raise InputError(
            f"{len(changed)} day(s) were merged before with other rows, first {changed[0]}; "
            "say with changed_days whether to add or to replace them"
        )
    replaced = changed if changed_days == "replace" else []
    retained = {
        day: history for day, history in table.notes.items() if day not in replaced
    }
    notes = {
        day: [*retained.get(day, ()), fingerprint]
        for day, fingerprint in unseen.items()
    }
    is_new = "true" if len(unseen) == len(days) else is_in(_DAY_KEY, unseen)
    return DeliveryCheckResult(is_new, is_in(_DAY_KEY, replaced), notes)
