"""Reference SQL (DuckDB dialect) for the history jobs, used to test them.

Each statement reads the raw tables registered as views under their own
names (``daily_sales`` here) and states what the matching job returns.
"""

# Rows with a real yyyy-MM-dd date (no other check).
DATED_ROWS_CTE = """
dated_rows AS (
    SELECT id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, store_nbr, family,
           sales, onpromotion, ingested_at
    FROM daily_sales
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"""

# Valid rows: a real date and both keys.
VALID_HISTORY_CTE = DATED_ROWS_CTE + """,
valid_history AS (
    SELECT * FROM dated_rows WHERE store_nbr IS NOT NULL AND family IS NOT NULL)"""

# The latest version of every (store_nbr, family, date).
CURRENT_HISTORY_CTE = VALID_HISTORY_CTE + """,
current_history AS (
    SELECT * FROM valid_history
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date
                               ORDER BY ingested_at DESC, id DESC) = 1)"""

HISTORY_COLS = "id, date, store_nbr, family, sales, onpromotion, ingested_at"

LOADED_HISTORY_SQL = f"WITH {VALID_HISTORY_CTE}\nSELECT {HISTORY_COLS} FROM valid_history"

CURRENT_HISTORY_SQL = f"WITH {CURRENT_HISTORY_CTE}\nSELECT {HISTORY_COLS} FROM current_history"

STORE_YEAR_EXTRACT_SQL = f"""WITH {DATED_ROWS_CTE}
SELECT {HISTORY_COLS} FROM dated_rows
WHERE store_nbr IN (1, 2, 3) AND date >= DATE '2017-01-01' AND date < DATE '2018-01-01'"""

REPORTING_HISTORY_SQL = f"""WITH {DATED_ROWS_CTE}
SELECT {HISTORY_COLS} FROM dated_rows WHERE store_nbr IN (1, 2, 3)"""

REPORTING_KPIS_SQL = f"""WITH {DATED_ROWS_CTE}
SELECT coalesce(sum(sales) FILTER (WHERE NOT isnan(sales)), 0.0) AS total_sales,
       count(DISTINCT family) AS families, count(DISTINCT store_nbr) AS stores
FROM dated_rows WHERE store_nbr IN (1, 2, 3)"""

ALL_HISTORY_KPIS_SQL = f"""WITH {DATED_ROWS_CTE}
SELECT coalesce(sum(sales) FILTER (WHERE NOT isnan(sales)), 0.0) AS total_sales,
       count(DISTINCT family) AS families, count(DISTINCT store_nbr) AS stores
FROM dated_rows"""

TRAINING_SLICE_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT {HISTORY_COLS} FROM current_history
WHERE date >= DATE '2017-07-01' AND store_nbr IN (1, 2, 3)"""

CALENDAR_FEATURES_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, family, date,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(date) AS INTEGER) AS iso_weekday,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday_mon0
FROM current_history"""

MOVING_AVERAGE_7_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, family, date, sales,
       avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM current_history"""

SERIES_ROW_COUNTS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, family, count(*) AS rows,
       count(*) FILTER (WHERE sales IS NOT NULL AND NOT isnan(sales)) AS sales_rows,
       min(date) AS first_date, max(date) AS last_date
FROM current_history GROUP BY store_nbr, family"""

SERIES_RECENT_ROWS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, family, date, sales, onpromotion, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC)
                   AS INTEGER) AS rank
    FROM current_history)
WHERE rank <= 10"""

SERIES_DATE_GAPS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
steps AS (SELECT store_nbr, family, date,
                 lead(date) OVER (PARTITION BY store_nbr, family ORDER BY date) AS next_date
          FROM current_history)
SELECT store_nbr, family, CAST(date + 1 AS DATE) AS gap_start,
       CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS missing_days
FROM steps WHERE next_date - date > 1"""

DIMENSION_VALUES_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT DISTINCT 'store' AS kind, CAST(store_nbr AS VARCHAR) AS value FROM current_history
UNION ALL
SELECT DISTINCT 'family' AS kind, family AS value FROM current_history"""

TOP_SERIES_BY_SALES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
last AS (SELECT max(date) AS d FROM current_history),
totals AS (
    SELECT store_nbr, family, sum(sales) FILTER (WHERE NOT isnan(sales)) AS total_sales
    FROM current_history, last
    WHERE date >= last.d - 27 AND date <= last.d
    GROUP BY store_nbr, family)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, store_nbr, family) AS INTEGER) AS rank,
       store_nbr, family, total_sales
FROM totals WHERE total_sales IS NOT NULL
ORDER BY rank LIMIT 10"""

PROMO_LIFT_BY_WEEKDAY_SQL = f"""WITH {CURRENT_HISTORY_CTE},
usable AS (SELECT * FROM current_history
           WHERE sales IS NOT NULL AND NOT isnan(sales) AND onpromotion IS NOT NULL),
agg AS (
    SELECT family, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
           count(*) FILTER (WHERE onpromotion > 0) AS promo_rows,
           count(*) FILTER (WHERE onpromotion = 0) AS plain_rows,
           avg(sales) FILTER (WHERE onpromotion > 0) AS promo_mean,
           avg(sales) FILTER (WHERE onpromotion = 0) AS plain_mean
    FROM usable GROUP BY ALL)
SELECT *, CASE WHEN plain_mean <> 0 THEN promo_mean / plain_mean - 1 END AS lift FROM agg"""

WHATIF_TRAINING_FEATURES_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, family, date, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CASE WHEN onpromotion > 0 THEN 1 ELSE 0 END AS is_promo, sales
FROM current_history WHERE sales IS NOT NULL AND NOT isnan(sales)"""

HISTORY_QUALITY_REPORT_SQL = f"""WITH {CURRENT_HISTORY_CTE},
distinct_rows AS (SELECT DISTINCT * FROM daily_sales),
valid_distinct AS (SELECT DISTINCT * FROM valid_history),
checks AS (
    SELECT 'bad_date' AS "check", count(*) FILTER (
               WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  OR try_strptime(date, '%Y-%m-%d') IS NULL) AS rows FROM daily_sales
    UNION ALL SELECT 'null_store', count(*) FILTER (WHERE store_nbr IS NULL) FROM daily_sales
    UNION ALL SELECT 'null_family', count(*) FILTER (WHERE family IS NULL) FROM daily_sales
    UNION ALL SELECT 'null_sales', count(*) FILTER (WHERE sales IS NULL) FROM daily_sales
    UNION ALL SELECT 'nan_sales', count(*) FILTER (WHERE isnan(sales)) FROM daily_sales
    UNION ALL SELECT 'negative_sales', count(*) FILTER (WHERE sales < 0) FROM daily_sales
    UNION ALL SELECT 'null_onpromotion', count(*) FILTER (WHERE onpromotion IS NULL) FROM daily_sales
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM daily_sales) - (SELECT count(*) FROM distinct_rows)
    UNION ALL SELECT 'superseded', (SELECT count(*) FROM valid_distinct) - (SELECT count(*) FROM current_history))
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {VALID_HISTORY_CTE},
versions AS (SELECT DISTINCT * FROM valid_history),
current AS (
    SELECT store_nbr, family, date, sales AS current_sales, ingested_at AS last_ingested_at
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date
                               ORDER BY ingested_at DESC, id DESC) = 1),
spread AS (
    SELECT store_nbr, family, date, count(*) AS versions,
           min(sales) FILTER (WHERE NOT isnan(sales)) AS min_sales,
           max(sales) FILTER (WHERE NOT isnan(sales)) AS max_sales
    FROM versions GROUP BY store_nbr, family, date HAVING count(*) >= 2)
SELECT store_nbr, family, date, versions, min_sales, max_sales, current_sales, last_ingested_at
FROM spread JOIN current USING (store_nbr, family, date)"""

WEEKLY_STORE_SALES_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_nbr, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       coalesce(sum(sales) FILTER (WHERE NOT isnan(sales)), 0.0) AS total_sales,
       count(*) AS family_days,
       count(*) FILTER (WHERE sales IS NOT NULL AND NOT isnan(sales)) AS sales_rows
FROM current_history GROUP BY ALL"""

DAILY_DEMAND_ANOMALIES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
based AS (
    SELECT store_nbr, family, date, sales,
           avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
                            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM current_history WHERE sales IS NOT NULL AND NOT isnan(sales))
SELECT *, (sales - baseline) / baseline AS change,
       CASE WHEN sales > baseline THEN 'SPIKE' ELSE 'DROP' END AS anomaly
FROM based WHERE baseline > 10 AND abs((sales - baseline) / baseline) > 0.30"""

# Every row of the raw table; text that is no real date becomes null.
CSV_HISTORY_SQL = """
SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       store_nbr, family, sales, onpromotion, ingested_at
FROM daily_sales"""

SALES_VERSION_HISTORY_SQL = f"""WITH {VALID_HISTORY_CTE},
versions AS (
    SELECT store_nbr, family, date, ingested_at, max(id) AS id
    FROM valid_history GROUP BY store_nbr, family, date, ingested_at)
SELECT v.store_nbr, v.family, v.date, v.id, h.sales, h.onpromotion, v.ingested_at AS valid_from,
       (SELECT min(n.ingested_at) FROM versions n WHERE n.store_nbr = v.store_nbr AND n.family = v.family
           AND n.date = v.date AND n.ingested_at > v.ingested_at) AS valid_to
FROM versions v JOIN (SELECT DISTINCT * FROM valid_history) h
  ON h.id = v.id AND h.ingested_at = v.ingested_at AND h.store_nbr = v.store_nbr AND h.family = v.family AND h.date = v.date"""
