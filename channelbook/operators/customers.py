"""Customer acquisition, retention and cross-sell metrics by channel.

Customers are identified by phone number across verticals. An agency's number can be a heavily
skewed key, so rows are pre-aggregated by day or month before any window partitioned by customer.
"""

from pyspark.sql import DataFrame

from channelbook.functions.dates import month_start
from channelbook.functions.numbers import ratio, safe_ratio
from channelbook.functions.sql import array_of, literal, lookup
from channelbook.operators.frames import aggregate, with_columns, window_clause
from channelbook.operators.measures import (
    MEASURE_AGGREGATES,
    mark_voucher_spend,
    aggregate_measures,
)
from channelbook.settings.verticals import HOTEL, LABELS, ORGANIC, VERTICALS

# Trips that can lead to a hotel stay. Same-day ties are attributed to the vertical listed first.
TRIP_VERTICALS = ("flight", "int_flight", "train")
MAX_DAYS_AFTER_TRIP = 14

_VERTICAL_NAMES = sorted(VERTICALS)
_RANKS_PER_DAY = len(_VERTICAL_NAMES) * len(LABELS)


def purchase_rank(date_expr: str) -> str:
    """Encode a purchase's date, vertical and label as a single integer sort key.

    Spark can use hash aggregation for the minimum of an integer, whereas a struct needs a sort.
    """
    vertical_index = lookup(
        "vertical", {name: i for i, name in enumerate(_VERTICAL_NAMES)}
    )
    label_index = lookup("label", {name: i for i, name in enumerate(LABELS)})
    return f"(unix_date({date_expr}) * {_RANKS_PER_DAY} + {vertical_index} * {len(LABELS)} + {label_index})"


def decode_purchase_rank(rank: str) -> dict[str, str]:
    """Decode a rank into ``first_date``, ``first_vertical`` and ``first_label`` expressions."""
    vertical_index = f"int(pmod({rank}, {_RANKS_PER_DAY}) DIV {len(LABELS)})"
    return {
        "first_date": f"date_from_unix_date(int(floor({rank} / {_RANKS_PER_DAY})))",
        "first_vertical": f"{array_of(_VERTICAL_NAMES)}[{vertical_index}]",
        "first_label": f"{array_of(LABELS)}[pmod({rank}, {len(LABELS)})]",
    }


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Aggregate orders and voucher cost by label and the source system's new-customer flag."""
    segment = lookup("new_customer", {True: "new", False: "returning"})
    segmented = with_columns(facts, segment=f"coalesce({segment}, 'unknown')")
    return aggregate_measures(segmented, ["label", "segment"]).selectExpr(
        "label",
        "segment",
        "orders",
        "units AS tickets",
        "double(voucher_spend) AS voucher_spend",
        f"{safe_ratio('voucher_spend', 'orders')} AS cpo",
    )


def customer_acquisition(purchases: DataFrame) -> DataFrame:
    """Return each customer's first purchase, lifetime orders and lifetime voucher spend.

    Most customers have a single order, so ``pre_aggregate_measures`` would shuffle two rows for
    each. Here spend stays on the order row, and only ticket vouchers get a second row, which is
    used to deduplicate them.
    """
    exploded_labels = (
        "explode(IF(voucher_order IS NULL, array(NULL), array(NULL, label)))"
    )
    pre_aggregated = aggregate(
        with_columns(mark_voucher_spend(purchases), voucher_label=exploded_labels),
        [
            "mobile",
            "vertical",
            "order_id",
            "voucher_label",
            "IF(voucher_label IS NULL, NULL, voucher_amount) AS ticket_spend",
        ],
        booking_spend="sum(voucher_amount) FILTER (WHERE NOT ticket_row AND voucher_amount != 0)",
        rank=f"min({purchase_rank('order_date')})",
        last_date="max(order_date)",
    )
    vertical_bit = lookup(
        "vertical", {name: 1 << i for i, name in enumerate(_VERTICAL_NAMES)}
    )
    lifetime_aggregates = {
        "last_date": "max(last_date)",
        "orders": "count(order_id) FILTER (WHERE voucher_label IS NULL)",
        "verticals": f"bigint(bit_count(bit_or({vertical_bit})))",
        "voucher_spend": f"double({MEASURE_AGGREGATES['voucher_spend']})",
    }
    customers = aggregate(
        with_columns(
            pre_aggregated, voucher_spend="coalesce(ticket_spend, booking_spend)"
        ),
        ["mobile"],
        first_rank="min(rank)",
        **lifetime_aggregates,
    )
    first_purchase = decode_purchase_rank("first_rank")
    return with_columns(customers, **first_purchase).select(
        "mobile", *first_purchase, *lifetime_aggregates
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by acquisition month and label."""
    customer_months = aggregate(
        purchases,
        ["mobile", f"{month_start('order_date')} AS month"],
        rank=f"min({purchase_rank('order_date')})",
        organic=f"bool_or(label = {literal(ORGANIC)})",
    )
    first_purchase = decode_purchase_rank("first_rank")
    cohort_members = with_columns(
        with_columns(
            customer_months, first_rank=f"min(rank) {window_clause(['mobile'])}"
        ),
        cohort_month=month_start(first_purchase["first_date"]),
        first_label=first_purchase["first_label"],
    )
    cohort_keys = ["cohort_month", "first_label"]
    activity = aggregate(
        cohort_members,
        [*cohort_keys, "month"],
        active_customers="count(*)",
        organic_customers="count_if(organic)",
    )
    return activity.selectExpr(
        *cohort_keys,
        "int(months_between(month, cohort_month)) AS months_since",
        "active_customers",
        "organic_customers",
        f"active_customers / first(active_customers) {window_clause(cohort_keys, 'month')} AS retention",
    )


def cross_sell_conversion(purchases: DataFrame) -> DataFrame:
    """Aggregate hotel stays by label and the vertical of the customer's recent trip, if any.

    The as-of join is implemented as a running maximum over each customer's purchase dates, which
    avoids generating stay-trip pairs.
    """
    ranked_verticals = TRIP_VERTICALS[::-1]
    num_verticals = len(ranked_verticals)
    is_stay = f"vertical = {literal(HOTEL.name)}"
    priority = lookup("vertical", {name: i for i, name in enumerate(ranked_verticals)})
    customer_days = aggregate(
        with_columns(purchases, label=f"IF({is_stay}, label, NULL)"),
        ["mobile", "order_date", "label"],
        stays=f"count(DISTINCT IF({is_stay}, order_id, NULL))",
        trip=f"max(unix_date(order_date) * {num_verticals} + {priority})",
    )
    stays = with_columns(
        customer_days, trip=f"max(trip) {window_clause(['mobile'], 'order_date')}"
    ).filter("stays > 0")
    days_since_trip = f"unix_date(order_date) - floor(trip / {num_verticals})"
    is_recent = f"{days_since_trip} <= {MAX_DAYS_AFTER_TRIP}"
    matched = with_columns(
        stays,
        days_after=f"IF({is_recent}, {days_since_trip}, NULL)",
        trip_vertical=f"IF({is_recent}, {array_of(ranked_verticals)}[pmod(trip, {num_verticals})], 'none')",
    )
    return aggregate(
        matched,
        ["label", "trip_vertical"],
        stays="sum(stays)",
        customers="count(DISTINCT mobile)",
        mean_days_after=ratio("sum(stays * days_after)", "sum(stays)"),
    )
