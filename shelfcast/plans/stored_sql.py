"""Reference SQL (DuckDB dialect) for the jobs over stored forecast and alert documents."""

from shelfcast.plans.feed_sql import SURGE_ALERTS_SQL
from shelfcast.plans.forecast_sql import ALL_STORE_FEATURES_CTE
from shelfcast.plans.history_sql import CURRENT_HISTORY_CTE

# Forecast documents, repeats collapsed, date parsed (null when not yyyy-MM-dd).
STORED_FORECASTS_CTE = """
stored_forecasts AS (
    SELECT store_nbr, family,
           CASE WHEN regexp_full_match(forecast_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(forecast_date, '%Y-%m-%d') AS DATE) END AS forecast_date,
           predicted_sales
    FROM (SELECT DISTINCT store_nbr, family, forecast_date, predicted_sales FROM forecast_docs))"""

# Stored alert dates as UTC timestamps: a day gives midnight, a window end its second.
ALERT_AT = """CASE
        WHEN regexp_full_match(alert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(alert_date, '%Y-%m-%d') AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(alert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(alert_date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
    END"""

# A number rounded half away from zero on its shortest decimal form, one decimal shown.
ONE_DECIMAL = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DECIMAL(38, 1))"


def _one_decimal(x: str) -> str:
    return "CAST(" + ONE_DECIMAL.format(x=x) + " AS VARCHAR)"


RULED_FORECASTS_CTE = f"""{ALL_STORE_FEATURES_CTE},
{STORED_FORECASTS_CTE},
baseline AS (SELECT store_nbr, family, max(moving_avg_7d) AS current_ma
             FROM features GROUP BY store_nbr, family),
joined AS (
    SELECT f.store_nbr, f.family, f.forecast_date, f.predicted_sales, b.current_ma,
           CASE WHEN b.current_ma <> 0
                THEN (f.predicted_sales - b.current_ma) / b.current_ma END AS change
    FROM stored_forecasts f JOIN baseline b USING (store_nbr, family)),
ruled AS (
    SELECT *, CASE WHEN predicted_sales > 500 THEN 'RESTOCK'
                   WHEN current_ma > 10 AND change > 0.30 THEN 'SPIKE'
                   WHEN current_ma > 10 AND change < -0.30 THEN 'DROP'
                   ELSE 'NORMAL' END AS alert_type
    FROM joined)"""

DEMAND_RULE_TABLE_SQL = f"""WITH {RULED_FORECASTS_CTE}
SELECT store_nbr, family, forecast_date, predicted_sales, current_ma, change, alert_type
FROM ruled"""

CLASSIFIED_FORECASTS_CTE = f"""{RULED_FORECASTS_CTE},
classified AS (
    SELECT family, store_nbr, forecast_date AS alert_date, alert_type,
           CASE alert_type
               WHEN 'RESTOCK' THEN 'High demand predicted (' || {_one_decimal('predicted_sales')}
                                   || '). Check stock levels.'
               WHEN 'SPIKE' THEN 'Demand Spike: ' || {_one_decimal('change * 100.0')}
                                 || '% increase expected.'
               WHEN 'DROP' THEN 'Demand Drop: ' || {_one_decimal('change * 100.0')}
                                || '% decrease expected.'
           END AS message,
           predicted_sales, current_ma
    FROM ruled WHERE alert_type <> 'NORMAL')"""

CLASSIFY_STORED_FORECASTS_SQL = f"""WITH {CLASSIFIED_FORECASTS_CTE}
SELECT * FROM classified"""

PUBLISHED_BATCH_ALERTS_SQL = f"""WITH {CLASSIFIED_FORECASTS_CTE},
new_alerts AS (SELECT family, store_nbr, strftime(alert_date, '%Y-%m-%d') AS alert_date,
                      alert_type, message FROM classified),
old_alerts AS (SELECT family, store_nbr, alert_date, alert_type, message FROM alert_docs
               WHERE alert_type IN ('RESTOCK', 'SPIKE', 'DROP'))
SELECT * FROM new_alerts
UNION ALL
SELECT * FROM old_alerts WHERE NOT EXISTS (SELECT 1 FROM new_alerts)"""

FORECAST_ACCURACY_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{STORED_FORECASTS_CTE},
pairs AS (
    SELECT f.store_nbr, f.family, f.predicted_sales - h.sales AS err
    FROM stored_forecasts f
    JOIN current_history h
      ON h.store_nbr = f.store_nbr AND h.family = f.family AND h.date = f.forecast_date
    WHERE f.predicted_sales IS NOT NULL AND NOT isnan(f.predicted_sales)
      AND h.sales IS NOT NULL AND NOT isnan(h.sales))
SELECT store_nbr, family, count(*) AS pairs, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) AS rmse, avg(err) AS bias
FROM pairs GROUP BY store_nbr, family"""

READ_STORED_FORECASTS_SQL = """
SELECT store_nbr, family,
       CASE WHEN regexp_full_match(forecast_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(forecast_date, '%Y-%m-%d') AS DATE) END AS forecast_date,
       predicted_sales
FROM forecast_docs"""

READ_STORED_ALERTS_SQL = f"""
SELECT family, store_nbr, product_id, store_id, {ALERT_AT} AS alert_at,
       alert_type, message, severity
FROM alert_docs"""

ALERT_FEED_SQL = f"""
SELECT CASE WHEN alert_type = 'REALTIME_SPIKE' THEN 'stream' ELSE 'batch' END AS origin,
       alert_type,
       CASE WHEN alert_type = 'REALTIME_SPIKE' THEN product_id ELSE family END AS product,
       CASE WHEN alert_type = 'REALTIME_SPIKE' THEN store_id
            ELSE CAST(store_nbr AS VARCHAR) END AS store,
       {ALERT_AT} AS alert_at, message, severity
FROM alert_docs"""

DEDUPE_STORED_ALERTS_SQL = """
SELECT family, store_nbr, product_id, store_id, alert_date, alert_type, message, severity,
       count(*) AS copies
FROM alert_docs
GROUP BY family, store_nbr, product_id, store_id, alert_date, alert_type, message, severity"""

ALERT_COUNTS_BY_TYPE_SQL = """
SELECT alert_type, count(*) AS documents,
       count(DISTINCT (family, store_nbr, product_id, store_id, alert_date, message, severity))
         AS distinct_alerts
FROM alert_docs GROUP BY alert_type"""

FORECAST_PREVIEW_SQL = f"""WITH {STORED_FORECASTS_CTE}
SELECT * FROM stored_forecasts
ORDER BY store_nbr NULLS FIRST, family NULLS FIRST, forecast_date NULLS FIRST,
         predicted_sales NULLS FIRST
LIMIT 5"""

FORECAST_TAIL_SQL = f"""WITH {STORED_FORECASTS_CTE}
SELECT * FROM (
    SELECT * FROM stored_forecasts
    ORDER BY store_nbr DESC NULLS LAST, family DESC NULLS LAST, forecast_date DESC NULLS LAST,
             predicted_sales DESC NULLS LAST
    LIMIT 10)
ORDER BY store_nbr NULLS FIRST, family NULLS FIRST, forecast_date NULLS FIRST,
         predicted_sales NULLS FIRST"""

TREND_ROWS_CTE = f"""{CURRENT_HISTORY_CTE},
{STORED_FORECASTS_CTE},
trend AS (
    SELECT store_nbr, family, date, sales AS value, 'actual' AS origin FROM current_history
    UNION ALL
    SELECT store_nbr, family, forecast_date, predicted_sales, 'forecast' FROM stored_forecasts
    WHERE forecast_date IS NOT NULL)"""

SERIES_TREND_SQL = f"""WITH {TREND_ROWS_CTE}
SELECT * FROM trend"""

SINGLE_SERIES_HISTORY_SQL = f"""WITH {TREND_ROWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY date, origin, value NULLS FIRST) AS INTEGER) AS seq,
       date, value, origin
FROM trend WHERE store_nbr = 1 AND family = 'DAIRY'"""

RESTOCK_BY_CAPACITY_SQL = """WITH stock AS (
    SELECT * FROM stock_levels WHERE family IS NOT NULL AND on_hand IS NOT NULL AND NOT isnan(on_hand)
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY counted_at DESC, count_id DESC) = 1),
dated AS (
    SELECT *, CAST(try_strptime(forecast_date, '%Y-%m-%d') AS DATE) AS day FROM forecast_docs
    WHERE regexp_full_match(forecast_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND predicted_sales IS NOT NULL AND NOT isnan(predicted_sales)),
forecasts AS (
    SELECT * FROM dated WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, day ORDER BY _id DESC) = 1),
due AS (
    SELECT s.store_nbr, s.family, s.on_hand, s.capacity, f.day, f.predicted_sales AS predicted,
           sum(f.predicted_sales) OVER (PARTITION BY s.store_nbr, s.family ORDER BY f.day) AS so_far
    FROM stock s JOIN forecasts f ON s.store_nbr = f.store_nbr AND s.family = f.family
    WHERE f.day > CAST(s.counted_at AT TIME ZONE 'UTC' AS DATE))
SELECT store_nbr, family, on_hand, capacity, sum(predicted) AS demand,
       min(day) FILTER (WHERE predicted > capacity AND NOT isnan(capacity)) AS restock_date,
       min(day) FILTER (WHERE so_far > on_hand) AS stockout_date
FROM due GROUP BY store_nbr, family, on_hand, capacity"""

ALERT_OUTCOMES_SQL = f"""WITH {ALL_STORE_FEATURES_CTE},
alerts AS (SELECT DISTINCT * EXCLUDE (_id) FROM alert_docs WHERE alert_type IN ('RESTOCK', 'SPIKE', 'DROP')),
measured AS (
    SELECT alert_type,
           (SELECT any_value(h.sales) FROM current_history h
            WHERE h.store_nbr = a.store_nbr AND h.family = a.family AND strftime(h.date, '%Y-%m-%d') = a.alert_date
              AND NOT isnan(h.sales)) AS actual,
           (SELECT max(moving_avg_7d) FROM features f
            WHERE f.store_nbr = a.store_nbr AND f.family = a.family
              AND strftime(f.date, '%Y-%m-%d') < a.alert_date) AS base
    FROM alerts a)
SELECT alert_type, count(*) AS alerts, count(actual + base) AS judged,
       count(CASE WHEN base IS NOT NULL AND alert_type =
                 CASE WHEN actual > 500 THEN 'RESTOCK'
                      WHEN base > 10 AND (actual - base) / base > 0.30 THEN 'SPIKE'
                      WHEN base > 10 AND (actual - base) / base < -0.30 THEN 'DROP' END THEN 1 END) AS came_true
FROM measured GROUP BY alert_type"""

PUBLISHED_STREAM_ALERTS_SQL = f"""WITH new_alerts AS (
    SELECT product_id, store_id, strftime(alert_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS alert_date,
           alert_type, message, severity
    FROM ({SURGE_ALERTS_SQL}))
SELECT * FROM new_alerts
UNION ALL
SELECT product_id, store_id, alert_date, alert_type, message, severity FROM alert_docs d
WHERE alert_type = 'REALTIME_SPIKE' AND NOT EXISTS (
    SELECT 1 FROM new_alerts n WHERE n.product_id IS NOT DISTINCT FROM d.product_id
        AND n.store_id IS NOT DISTINCT FROM d.store_id AND n.alert_date IS NOT DISTINCT FROM d.alert_date)"""
