"""Reference SQL (DuckDB dialect) for the jobs on stock counts."""

from shelfcast.plans.history_sql import CURRENT_HISTORY_CTE

USABLE_COUNTS_CTE = CURRENT_HISTORY_CTE + """,
sales AS (SELECT * FROM current_history WHERE sales IS NOT NULL AND NOT isnan(sales)),
usable AS (
    SELECT *, CAST(counted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM stock_levels
    WHERE family IS NOT NULL AND on_hand IS NOT NULL AND NOT isnan(on_hand))"""

STOCK_COUNT_RECONCILIATION_SQL = f"""WITH {USABLE_COUNTS_CTE},
daily AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, day ORDER BY counted_at DESC, count_id DESC) = 1),
pairs AS (
    SELECT store_nbr, family, lag(day) OVER w AS from_date, day AS to_date, lag(on_hand) OVER w AS opening,
           on_hand AS closing
    FROM daily WINDOW w AS (PARTITION BY store_nbr, family ORDER BY day)),
totals AS (
    SELECT p.*, coalesce(sum(s.sales), 0) AS sold, count(s.sales) AS sales_days
    FROM pairs p LEFT JOIN sales s
      ON s.store_nbr = p.store_nbr AND s.family = p.family AND s.date > p.from_date AND s.date <= p.to_date
    WHERE from_date IS NOT NULL GROUP BY ALL)
SELECT *, closing - opening + sold AS difference FROM totals"""

# Overlaps of the running totals of both sides, joined pair by pair.
STOCK_TRANSFER_PLAN_SQL = f"""WITH {USABLE_COUNTS_CTE},
stock AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY counted_at DESC, count_id DESC) = 1),
demand AS (
    SELECT k.store_nbr, k.family, k.on_hand, CASE WHEN NOT isnan(k.capacity) THEN k.capacity END AS room,
           sum(s.sales) AS demand
    FROM stock k JOIN sales s
      ON s.store_nbr = k.store_nbr AND s.family = k.family AND s.date <= k.day AND s.date > k.day - 7
    GROUP BY ALL),
short AS (
    SELECT *, sum(units) OVER (PARTITION BY family ORDER BY units DESC, store_nbr) AS top FROM (
        SELECT family, store_nbr, ceil(round(least(demand, room) - on_hand, 3)) AS units FROM demand)
    WHERE units > 0),
spare AS (
    SELECT *, sum(units) OVER (PARTITION BY family ORDER BY units DESC, store_nbr) AS top FROM (
        SELECT family, store_nbr, floor(round(on_hand - demand, 3)) AS units FROM demand)
    WHERE units > 0)
SELECT family, a.store_nbr AS from_store, b.store_nbr AS to_store,
       CAST(least(a.top, b.top) - greatest(a.top - a.units, b.top - b.units) AS BIGINT) AS units
FROM spare a JOIN short b USING (family)
WHERE least(a.top, b.top) > greatest(a.top - a.units, b.top - b.units)"""
