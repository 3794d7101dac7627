"""DuckDB reference queries for channel metrics over time."""

from itertools import product

from channelbook.plans.attribution_sql import LABELLED, with_spend
from channelbook.plans.reports_sql import MONTHLY_REPORTS, build_report_sql

_IS_PERFORMANCE = """vertical <> 'brand' AND (channel = 'cross_sell' AND vertical = 'hotel'
    OR channel IN ('adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'other_voucher'))"""


def _grouping_set_sql(vertical_expr: str, label_expr: str, month_expr: str) -> str:
    facts_sql = f"SELECT *, {vertical_expr} AS v, {label_expr} AS l, {month_expr} AS m FROM facts"
    return f"""
    SELECT v AS vertical, l AS label, m AS order_month,
        count(DISTINCT f.vertical || ' ' || order_id) AS orders, coalesce(sum(units), 0) AS units,
        coalesce(sum(spend), 0)::DOUBLE AS voucher_spend
    FROM ({with_spend(facts_sql, "m")}) f GROUP BY v, l, m"""


_DIMENSIONS = ("vertical", "label", "strftime(order_date, '%Y-%m')")
_GROUPING_SETS = product(*((dimension, "'all'") for dimension in _DIMENSIONS))

CHANNEL_CUBE = f"""
WITH facts AS (SELECT * FROM ({LABELLED}) WHERE order_date IS NOT NULL)
{" UNION ALL ".join(_grouping_set_sql(*grouping_set) for grouping_set in _GROUPING_SETS)}
"""

_WINDOWS = """
SELECT d::DATE - 27 AS since, d::DATE AS until
FROM generate_series(DATE '2023-07-01', DATE '2023-12-20', INTERVAL 1 DAY) t(d)
"""

ROLLING_COST_PER_ORDER = f"""
SELECT vertical, channel, until AS end_date, bdg, orders, cpo
FROM ({build_report_sql(_WINDOWS)}) WHERE {_IS_PERFORMANCE}
"""

MONTH_OVER_MONTH = f"""
WITH months AS (SELECT * FROM ({MONTHLY_REPORTS}) WHERE {_IS_PERFORMANCE})
SELECT vertical, channel, m.month_start, m.bdg, m.orders, p.bdg AS prev_bdg,
    p.orders AS prev_orders, (m.orders - p.orders) * p.bdg / nullif(p.orders, 0) AS volume_effect,
    m.bdg - p.bdg - volume_effect AS rate_effect
FROM months m JOIN months p USING (vertical, channel)
WHERE m.month_start = last_day(p.month_start) + 1
"""
