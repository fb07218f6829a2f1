"""Reference SQL (DuckDB dialect) for the forecast training table and its views."""

from shelfcast.plans.history_sql import CURRENT_HISTORY_CTE


def _features_cte(stores: str | None) -> str:
    store_filter = f" AND store_nbr IN ({stores})" if stores else ""
    return f"""{CURRENT_HISTORY_CTE},
sliced AS (
    SELECT store_nbr, family, date, sales, onpromotion FROM current_history
    WHERE date >= DATE '2017-07-01'{store_filter}),
featured AS (
    SELECT store_nbr, family, date, sales, onpromotion,
           CAST(dayofyear(date) AS INTEGER) AS day_of_year,
           CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
           CAST(month(date) AS INTEGER) AS month,
           avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
    FROM sliced),
features AS (
    SELECT * FROM featured
    WHERE sales IS NOT NULL AND NOT isnan(sales) AND onpromotion IS NOT NULL
      AND moving_avg_7d IS NOT NULL AND NOT isnan(moving_avg_7d))"""


# Training rows of stores 1-3, and of every store.
FEATURES_CTE = _features_cte("1, 2, 3")
ALL_STORE_FEATURES_CTE = _features_cte(None)

FORECAST_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT store_nbr, family, date, sales, onpromotion, day_of_year, day_of_week, month,
       moving_avg_7d
FROM features"""

SERIES_BASELINE_SQL = f"""WITH {FEATURES_CTE}
SELECT store_nbr, family, max(moving_avg_7d) AS peak_ma,
       arg_max(moving_avg_7d, date) AS latest_ma, count(*) AS rows
FROM features GROUP BY store_nbr, family"""

LAST_OBSERVED_DATE_SQL = f"""WITH {FEATURES_CTE}
SELECT max(date) AS last_date FROM features"""

FUTURE_GRID_SQL = f"""WITH {FEATURES_CTE},
last AS (SELECT max(date) AS d FROM features),
families AS (SELECT DISTINCT family FROM features),
stores AS (SELECT unnest([1, 2, 3]) AS store_nbr),
days AS (SELECT CAST(last.d + CAST(k AS INTEGER) AS DATE) AS forecast_date
         FROM last, (SELECT unnest(range(1, 8)) AS k))
SELECT CAST(store_nbr AS INTEGER) AS store_nbr, family, forecast_date,
       CAST(dayofyear(forecast_date) AS INTEGER) AS day_of_year,
       CAST(dayofweek(forecast_date) + 1 AS INTEGER) AS day_of_week,
       CAST(month(forecast_date) AS INTEGER) AS month, 0 AS onpromotion
FROM stores, families, days"""

FAMILY_INDEX_SQL = f"""WITH {FEATURES_CTE}
SELECT family, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, family) - 1 AS DOUBLE) AS family_idx
FROM features GROUP BY family"""

FEATURE_VECTORS_SQL = f"""WITH {FEATURES_CTE},
numbering AS (
    SELECT family, CAST(row_number() OVER (ORDER BY count(*) DESC, family) - 1 AS DOUBLE) AS idx
    FROM features GROUP BY family)
SELECT store_nbr, family, date,
       [CAST(day_of_year AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE), idx,
        CAST(onpromotion AS DOUBLE)] AS features,
       sales AS label
FROM features JOIN numbering USING (family)"""

WEEKDAY_SALES_PROFILE_SQL = f"""WITH {FEATURES_CTE}
SELECT store_nbr, family, day_of_week, count(*) AS rows, avg(sales) AS mean_sales,
       sum(sum(sales)) OVER (PARTITION BY store_nbr, family)
         / sum(count(*)) OVER (PARTITION BY store_nbr, family) AS series_mean
FROM features GROUP BY store_nbr, family, day_of_week"""
