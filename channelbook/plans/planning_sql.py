"""DuckDB queries for the planning steps downstream of the actuals report."""

from channelbook.plans.attribution_sql import IN_PERIOD
from channelbook.plans.loading_sql import nan_to_null
from channelbook.plans.reports_sql import (
    ACTUALS_REPORT,
    INT_FLIGHT_REPORT,
    safe_divide_sql,
    build_report_sql,
)

DEDUPLICATE_LINE = f"""
SELECT *, total_orders - channel_orders AS orders, {safe_divide_sql("orders", "total_orders")} AS os
FROM (
    SELECT vertical, (sum(orders) FILTER (channel <> 'total'))::BIGINT AS channel_orders,
        max(orders) FILTER (channel = 'total') AS total_orders
    FROM ({ACTUALS_REPORT}) WHERE vertical <> 'brand' GROUP BY 1)
"""

CHANNEL_CLASSES = f"""
WITH report AS ({ACTUALS_REPORT}),
classes AS (
    SELECT vertical, CASE WHEN channel IN ('pr', 'sms', 'social', 'display', 'seo', 'offline')
        THEN 'non_performance' ELSE 'performance' END AS channel_class, coalesce(sum(bdg), 0) AS bdg
    FROM report WHERE channel NOT IN ('other', 'total') GROUP BY 1, 2
)
SELECT vertical, channel_class, c.bdg, {safe_divide_sql("c.bdg", "r.bdg")} AS spend_share
FROM classes c JOIN report r USING (vertical) WHERE channel = 'total'
"""

ADJUSTED_TOTALS = f"""
WITH extras AS (
    SELECT coalesce(sum(extra_orders), 0)::BIGINT AS more_orders,
        coalesce(sum({nan_to_null("extra_tickets")}), 0) AS more_tickets
    FROM reported_orders WHERE vertical = 'int_flight' AND report_date {IN_PERIOD}
), grown AS (
    SELECT channel, bdg, cpo, cpt, orders + (channel = 'total')::INT * more_orders AS orders,
        tickets + (channel = 'total')::INT * more_tickets AS tickets
    FROM ({INT_FLIGHT_REPORT}), extras
)
SELECT channel, bdg, orders, tickets,
    CASE WHEN channel = 'total' THEN {safe_divide_sql("bdg", "orders")} ELSE cpo END AS cpo,
    CASE WHEN channel = 'total' THEN {safe_divide_sql("bdg", "tickets")} ELSE cpt END AS cpt,
    {safe_divide_sql("orders", "(SELECT orders FROM grown WHERE channel = 'total')")} AS os
FROM grown
"""

_PLANNED_DAYS = """
SELECT since, unnest(generate_series(since, last_day(since), INTERVAL 1 DAY))::DATE AS until
FROM (SELECT DISTINCT month_start AS since FROM marketing_plan WHERE day(month_start) = 1)
"""

BUDGET_PACING = f"""
SELECT vertical, channel, until AS as_of, bdg AS spent,
    budget * day(until) / day(last_day(until)) AS budget_to_date, bdg / budget_to_date AS pace
FROM ({build_report_sql(_PLANNED_DAYS)}) JOIN (
    SELECT month_start AS since, vertical, channel, sum({nan_to_null("plan_spend")}) AS budget
    FROM marketing_plan GROUP BY ALL) USING (since, vertical, channel)
WHERE budget > 0 AND bdg IS NOT NULL AND channel <> 'total'
"""
