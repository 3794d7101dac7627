"""DuckDB reference queries for the time series checks. The fitted model has no SQL equivalent."""

from channelbook.plans.loading_sql import nan_to_null

UNFILTERED_SERIES = f"""
SELECT vertical, market_id, sale_date, coalesce(sum({nan_to_null("units")}), 0) AS y,
    count(*) AS source_rows
FROM sales_history
WHERE vertical IS NOT NULL AND market_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
"""

SERIES = f"SELECT * FROM ({UNFILTERED_SERIES}) WHERE vertical <> 'flight' OR sale_date >= '2023-06-07'"

SERIES_FREQUENCY = f"""
SELECT vertical, market_id, count(*) AS n_dates, min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    CASE WHEN count(DISTINCT step) = 1 THEN min(step) END::INT AS step_days,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_days,
    CASE WHEN n_dates < 14 THEN 'short' WHEN missing_days > 0 THEN 'gaps' ELSE 'ok' END AS status
FROM (
    SELECT *, sale_date - lag(sale_date) OVER (
        PARTITION BY vertical, market_id ORDER BY sale_date) AS step
    FROM ({SERIES}))
GROUP BY 1, 2
"""

FILLED_SERIES = f"""
WITH series AS ({SERIES}),
days AS (
    SELECT vertical, market_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM series GROUP BY 1, 2
)
SELECT vertical, market_id, sale_date, coalesce(series.y, 0) AS y, source_rows IS NULL AS filled
FROM days LEFT JOIN series USING (vertical, market_id, sale_date)
"""

SALES_SPIKES = f"""
WITH series AS ({SERIES})
SELECT vertical, market_id, d.sale_date, d.y, median(p.y) AS baseline, d.y - median(p.y) AS excess
FROM series d JOIN series p USING (vertical, market_id)
WHERE abs(p.sale_date - d.sale_date) IN (7, 14, 21, 28)
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 4 AND d.y > 2 * baseline AND excess >= 5
"""

LEVEL_SHIFTS = f"""
WITH series AS ({UNFILTERED_SERIES}),
sides AS (
    SELECT vertical, market_id, s.sale_date AS shift_date, p.y,
        CASE WHEN p.sale_date < s.sale_date THEN p.y END AS early,
        CASE WHEN p.sale_date >= s.sale_date THEN p.y END AS late
    FROM series s JOIN series p USING (vertical, market_id)
), splits AS (
    SELECT vertical, market_id, shift_date, avg(early) AS mean_before, avg(late) AS mean_after,
        1 - (var_pop(early) * count(early) + var_pop(late) * count(late))
            / (var_pop(y) * count(*)) AS explained
    FROM sides GROUP BY 1, 2, 3
    HAVING count(early) >= 14 AND count(late) >= 14 AND min(y) < max(y)
), best AS (
    SELECT * FROM splits
    QUALIFY explained >= max(explained) OVER (PARTITION BY vertical, market_id) - 1e-9
)
SELECT * FROM best QUALIFY shift_date = min(shift_date) OVER (PARTITION BY vertical, market_id)
"""
