"""Reference SQL (DuckDB dialect) for the jobs over the point-of-sale feed."""

# Every line with its parsed event members (null members for lines that are not JSON objects).
PARSED_LINES_CTE = r"""
json_lines AS (
    SELECT line_id, batch_id, received_at, value,
           try_cast(trim(value, chr(32) || chr(9) || chr(13) || chr(10)) AS JSON) AS js
    FROM pos_lines),
typed_lines AS (
    SELECT line_id, batch_id, received_at, value,
           coalesce(json_type(js) = 'OBJECT', false) AS is_event,
           CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN js ->> '$.timestamp' END AS ts_text,
           CASE WHEN json_type(js, '$.product_id') = 'VARCHAR' THEN js ->> '$.product_id' END AS product_id,
           CASE WHEN json_type(js, '$.store_id') = 'VARCHAR' THEN js ->> '$.store_id' END AS store_id,
           CASE WHEN json_type(js, '$.sales') IN ('UBIGINT', 'BIGINT')
                 AND try_cast(js ->> '$.sales' AS BIGINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(js ->> '$.sales' AS INTEGER) END AS sales
    FROM json_lines),
parsed_lines AS (
    SELECT line_id, batch_id, received_at, value, is_event,
           CASE WHEN is_event AND regexp_full_match(ts_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_text
                                   ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS event_time,
           CASE WHEN is_event THEN product_id END AS product_id,
           CASE WHEN is_event THEN store_id END AS store_id,
           CASE WHEN is_event THEN sales END AS sales
    FROM typed_lines),
events AS (SELECT * FROM parsed_lines WHERE is_event)"""

# Each timed event in its two one-minute windows sliding by 30 seconds.
EVENT_WINDOWS_CTE = PARSED_LINES_CTE + """,
window_starts AS (
    SELECT *, to_timestamp(floor(epoch_us(event_time) / 30000000) * 30) AS s0
    FROM events WHERE event_time IS NOT NULL),
event_windows AS (
    SELECT batch_id, event_time, product_id, store_id, sales, s0 AS window_start FROM window_starts
    UNION ALL
    SELECT batch_id, event_time, product_id, store_id, sales, s0 - INTERVAL 30 SECOND
    FROM window_starts),
window_totals AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, product_id, store_id,
           sum(sales) AS total_sales
    FROM event_windows GROUP BY ALL)"""

# Windows counted under a two-minute watermark that advances once per arrival batch.
WATERMARKED_CTE = EVENT_WINDOWS_CTE + """,
batch_max AS (SELECT batch_id, max(event_time) AS mx FROM events
              WHERE event_time IS NOT NULL GROUP BY batch_id),
marks AS (SELECT batch_id,
                 max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 2 MINUTE AS wm
          FROM batch_max),
counted AS (
    SELECT w.* FROM event_windows w LEFT JOIN marks m USING (batch_id)
    WHERE m.wm IS NULL OR w.window_start + INTERVAL 60 SECOND > m.wm),
counted_totals AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, product_id, store_id,
           sum(sales) AS total_sales
    FROM counted GROUP BY ALL)"""

SURGE_COLUMNS = """product_id, store_id, window_end AS alert_date, 'REALTIME_SPIKE' AS alert_type,
       'Real-time surge! ' || CAST(total_sales AS VARCHAR) || ' items sold in last minute.' AS message,
       'CRITICAL' AS severity, CAST(total_sales AS BIGINT) AS total_sales"""

PARSE_SALE_EVENTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, batch_id, event_time, product_id, store_id, sales FROM events"""

EVENT_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, batch_id,
       CASE WHEN NOT is_event THEN 'not_json_object'
            WHEN event_time IS NULL THEN 'no_timestamp'
            ELSE 'bad_sales' END AS reason,
       value
FROM parsed_lines WHERE NOT is_event OR event_time IS NULL OR sales IS NULL"""

SLIDING_WINDOW_TOTALS_SQL = f"""WITH {EVENT_WINDOWS_CTE}
SELECT window_start, window_end, product_id, store_id, CAST(total_sales AS BIGINT) AS total_sales
FROM window_totals"""

SURGE_ALERTS_SQL = f"""WITH {EVENT_WINDOWS_CTE}
SELECT {SURGE_COLUMNS} FROM window_totals WHERE total_sales > 50"""

WATERMARKED_SURGE_ALERTS_SQL = f"""WITH {WATERMARKED_CTE}
SELECT {SURGE_COLUMNS} FROM counted_totals WHERE total_sales > 50"""

CLOSED_WINDOW_TOTALS_SQL = f"""WITH {WATERMARKED_CTE},
final_mark AS (SELECT max(event_time) - INTERVAL 2 MINUTE AS wm FROM events)
SELECT window_start, window_end, product_id, store_id, CAST(total_sales AS BIGINT) AS total_sales
FROM counted_totals, final_mark WHERE window_end <= final_mark.wm"""

ALERTS_LOST_TO_WATERMARK_SQL = f"""WITH {WATERMARKED_CTE},
full_alerts AS (SELECT * FROM window_totals WHERE total_sales > 50),
kept AS (SELECT * FROM counted_totals WHERE total_sales > 50)
SELECT a.product_id, a.store_id, a.window_end AS alert_date,
       CAST(a.total_sales AS BIGINT) AS total_all, CAST(c.total_sales AS BIGINT) AS total_counted
FROM full_alerts a
LEFT JOIN counted_totals c
  ON a.product_id IS NOT DISTINCT FROM c.product_id AND a.store_id IS NOT DISTINCT FROM c.store_id
 AND a.window_start = c.window_start
WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE a.product_id IS NOT DISTINCT FROM k.product_id
      AND a.store_id IS NOT DISTINCT FROM k.store_id AND a.window_start = k.window_start)"""

FIRST_DELIVERY_LINES = """pos_lines AS (
    SELECT * FROM raw_pos_lines
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY line_id) = 1)"""

SURGE_ALERTS_DEDUP_LINES_SQL = f"""WITH raw_pos_lines AS (SELECT * FROM pos_lines),
{FIRST_DELIVERY_LINES}, {EVENT_WINDOWS_CTE}
SELECT {SURGE_COLUMNS} FROM window_totals WHERE total_sales > 50"""

EVENTS_DAILY_ROLLUP_SQL = f"""WITH raw_pos_lines AS (SELECT * FROM pos_lines),
{FIRST_DELIVERY_LINES}, {PARSED_LINES_CTE}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS sale_date, product_id, store_id,
       CAST(sum(sales) AS BIGINT) AS units, count(*) AS events
FROM events WHERE event_time IS NOT NULL GROUP BY ALL"""

EVENT_LAG_BY_BATCH_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT batch_id, count(*) AS lines, count(event_time) AS timed_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 120000000) AS late_events,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_lag_seconds
FROM parsed_lines GROUP BY batch_id"""

TOP_SURGE_WINDOWS_SQL = f"""WITH {EVENT_WINDOWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, window_start NULLS FIRST,
                               product_id NULLS FIRST, store_id NULLS FIRST) AS INTEGER) AS rank,
       window_start, window_end, product_id, store_id, CAST(total_sales AS BIGINT) AS total_sales
FROM window_totals WHERE total_sales IS NOT NULL
ORDER BY rank LIMIT 10"""

APPROX_DISTINCT_PRODUCTS_EXACT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT store_id, CAST(timezone('UTC', event_time) AS DATE) AS sale_date, count(*) AS events,
       count(DISTINCT product_id) AS products
FROM events WHERE event_time IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL"""

SURGE_ALERTS_BY_STORE_SQL = f"""WITH {EVENT_WINDOWS_CTE},
alerts AS (SELECT * FROM window_totals WHERE total_sales > 50)
SELECT store_id, count(*) AS alerts, count(DISTINCT product_id) AS products,
       CAST(max(total_sales) AS BIGINT) AS peak_total,
       min(window_end) AS first_alert, max(window_end) AS last_alert
FROM alerts GROUP BY store_id"""

SURGE_EPISODES_SQL = f"""WITH {EVENT_WINDOWS_CTE},
alerts AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER w, true) AS apart
    FROM window_totals WHERE total_sales > 50
    WINDOW w AS (PARTITION BY product_id, store_id ORDER BY window_start)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY product_id, store_id ORDER BY window_start) AS episode
    FROM alerts),
episodes AS (
    SELECT product_id, store_id, min(window_start) AS started_at, max(window_end) AS ended_at,
           count(*) AS alerts, CAST(max(total_sales) AS BIGINT) AS peak_sales
    FROM numbered GROUP BY product_id, store_id, episode)
SELECT x.*, (SELECT CAST(sum(e.sales) AS BIGINT) FROM events e
             WHERE e.product_id IS NOT DISTINCT FROM x.product_id AND e.store_id IS NOT DISTINCT FROM x.store_id
               AND e.event_time >= x.started_at AND e.event_time < x.ended_at) AS units
FROM episodes x"""

FORECAST_PRODUCTS_SQL = f"""WITH days AS ({EVENTS_DAILY_ROLLUP_SQL}),
horizon AS (SELECT max(sale_date) AS last FROM days),
series AS (SELECT DISTINCT product_id, store_id, last FROM days, horizon WHERE sale_date > last - 28),
targets AS (SELECT *, last + CAST(d AS INTEGER) AS forecast_date FROM series, range(1, 8) r(d))
SELECT t.product_id, t.store_id, t.forecast_date, coalesce(sum(d.units), 0) / 4.0::DOUBLE AS predicted_units
FROM targets t LEFT JOIN days d
  ON d.product_id IS NOT DISTINCT FROM t.product_id AND d.store_id IS NOT DISTINCT FROM t.store_id
 AND d.sale_date > t.last - 28 AND dayofweek(d.sale_date) = dayofweek(t.forecast_date)
GROUP BY t.product_id, t.store_id, t.forecast_date"""
