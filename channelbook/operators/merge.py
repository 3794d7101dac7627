"""Merge new deliveries into stored tables. Each merge is atomic and idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from channelbook.errors import InputError
from channelbook.functions.dates import format_year_month
from channelbook.functions.numbers import sum_or_zero
from channelbook.functions.sql import case_when, literal
from channelbook.operators.deliveries import check_delivery, fingerprint_aggregates
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.lookups import (
    prepare_lookup,
    broadcast_if_small,
    apply_bloom_filter,
)
from channelbook.sources.sinks import materialize
from channelbook.sources.stored import VersionedTable, collect_partition_values

_ORDER_KEYS = ["vertical", "order_id"]

# The export date in days since the epoch. A null date sorts before all others.
_DELIVERY_DAY = "coalesce(unix_date(export_date), -2147483647)"


def _delivery_month(day: str) -> str:
    return f"coalesce({format_year_month(day)}, 'undated')"


def upsert_orders(
    table: VersionedTable, delivery: DataFrame, changed_days: str = "refuse"
) -> None:
    """Upsert facts into a table, keeping only the rows from each order's latest delivery.

    See ``check_delivery`` for how new rows are detected and what ``changed_days`` does. Replacing
    a day does not restore older rows that its orders had superseded.

    The table is partitioned by delivery month. The full-table scan reads only the keys, and only
    those of delivered orders are shuffled. Only affected partitions are rewritten.
    """
    delivery = materialize(delivery, "delivery")
    fingerprints = aggregate(
        delivery,
        ["vertical", "export_date"],
        **fingerprint_aggregates(delivery.columns),
    )
    check_result = check_delivery(table, fingerprints, changed_days)
    if table.exists and not check_result.notes:
        return
    rows = delivery.filter(check_result.is_new)
    stored = None
    affected_partitions = set()
    if table.exists:
        stored = apply_bloom_filter(
            table.read().filter(f"NOT {check_result.is_replaced}"), rows, _ORDER_KEYS
        )
    redelivered = materialize(_find_redelivered_orders(rows, stored), "redelivered")
    if table.exists:
        outdated = redelivered.filter("outdated").selectExpr(
            "stored_date AS export_date"
        )
        affected_partitions = collect_partition_values(
            union_by_name([rows, outdated]), _delivery_month("export_date")
        )
        rows = (
            table.read(affected_partitions)
            .filter(f"NOT {check_result.is_replaced}")
            .unionByName(rows)
        )

    latest = _drop_superseded(rows, broadcast_if_small(redelivered))
    table.replace_partitions(
        latest,
        _delivery_month("export_date"),
        affected_partitions,
        notes=check_result.notes,
    )


def filter_latest_deliveries(facts: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Keep facts whose order has no later delivery in ``all_rows``.

    ``all_rows`` must be unfiltered, because a later delivery may cancel the order. Only rows that
    could supersede a fact are shuffled. Deliveries before the earliest export date in ``facts``
    are read only for facts without an export date.
    """
    min_date, has_undated = facts.selectExpr(
        "min(export_date)", "bool_or(export_date IS NULL)"
    ).first()
    versions = [facts.select(*_ORDER_KEYS, "export_date")]
    if min_date:
        later = all_rows.filter(f"export_date > {literal(min_date)}")
        versions.append(apply_bloom_filter(later, facts, _ORDER_KEYS))
    if has_undated:
        earlier = all_rows.filter(
            f"export_date <= {literal(min_date)}" if min_date else "true"
        )
        versions.append(
            apply_bloom_filter(
                earlier, facts.filter("export_date IS NULL"), _ORDER_KEYS
            )
        )
    return _drop_superseded(
        facts, prepare_lookup(_find_redelivered_orders(union_by_name(versions)))
    )


def _drop_superseded(facts: DataFrame, redelivered: DataFrame) -> DataFrame:
    is_superseded = expr(
        "fact.vertical = newer.vertical AND fact.order_id = newer.order_id "
        f"AND {_DELIVERY_DAY} < latest_day"
    )
    return facts.alias("fact").join(
        redelivered.alias("newer"), is_superseded, "left_anti"
    )


def _find_redelivered_orders(
    delivery: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Find the few orders with multiple export dates and flag those with outdated stored rows."""
    versions = union_by_name(
        rows.selectExpr(
            *_ORDER_KEYS,
            "export_date",
            f"{_DELIVERY_DAY} AS day",
            f"{is_stored} AS is_stored",
        )
        for rows, is_stored in ((delivery, False), (stored, True))
        if rows is not None
    )
    return aggregate(
        versions.filter("order_id IS NOT NULL"),
        _ORDER_KEYS,
        earliest_day="min(day)",
        latest_day="max(day)",
        stored_date="max(IF(is_stored, export_date, NULL))",
        outdated="max(IF(is_stored, day, NULL)) < max(day)",
    ).filter("earliest_day < latest_day")


def add_daily_sales(
    table: VersionedTable, facts: DataFrame, changed_days: str = "refuse"
) -> None:
    """Merge attributed facts into a table of row counts and units per vertical, label and day.

    Duplicate or overlapping deliveries are not double-counted; see ``check_delivery``.
    ``merge_action`` records how the last delivery with new data affected each row.
    """
    if changed_days == "replace":
        raise InputError(
            "Sums cannot replace a day; load all exports into a new table instead"
        )
    keys = ["vertical", "label", "order_date"]
    # Exclude the label so that a code sheet change does not alter the delivery's fingerprint.
    fingerprint_columns = [
        "order_id",
        "order_date",
        "discount_code",
        "discount",
        "units",
    ]
    daily_sales = aggregate(
        facts.filter("order_date IS NOT NULL"),
        [*keys, "export_date"],
        units="sum(units)",
        **fingerprint_aggregates(fingerprint_columns),
    )
    daily_sales = materialize(daily_sales, "new-sales")
    check_result = check_delivery(table, daily_sales, changed_days)
    if table.exists and not check_result.notes:
        return
    new_sales = with_columns(daily_sales.filter(check_result.is_new), is_new="true")
    actions = [
        ("count(is_new) = 0", "'unchanged'"),
        ("count(is_new) < count(*)", "'updated'"),
    ]
    merged = aggregate(
        union_by_name([new_sales, table.read()]) if table.exists else new_sales,
        keys,
        fact_rows="sum(fact_rows)",
        units=sum_or_zero("units"),
        merge_action=case_when(actions, otherwise="'inserted'"),
    )
    table.replace(merged, notes=check_result.notes)
