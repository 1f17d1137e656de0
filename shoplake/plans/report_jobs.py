"""Report jobs: rankings, mixes, trends, cohorts and per-entity summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import reports
from shoplake.plans.context import Run
from shoplake.plans.sqlparts import STAR_CTES


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best-selling products by sales amount."""
    return reports.top_products(Run(spark, data_dir).star, n)


def geo_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and share by customer country and, separately, by segment."""
    return reports.geo_segment_mix(Run(spark, data_dir).star)


def sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales, units and distinct orders (Sunday-start weeks)."""
    return reports.sales_weekly(Run(spark, data_dir).star)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales against the same-month mean of earlier years."""
    return reports.forecast_vs_actual(Run(spark, data_dir).star)


def churn_candidates(spark: SparkSession, data_dir: str, as_of: date | str = date(2026, 12, 31),
                     days: int = 90) -> DataFrame:
    """Buyers whose last order is more than ``days`` before ``as_of``."""
    return reports.churn_candidates(Run(spark, data_dir).star, as_of, days)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers by first-order month and months since."""
    return reports.customer_cohorts(Run(spark, data_dir).star)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and active customers by first-order month and months since."""
    return reports.cohort_revenue(Run(spark, data_dir).star)


def stock_cover_days(spark: SparkSession, data_dir: str, as_of: date | str = date(2026, 12, 31),
                     days: int = 28) -> DataFrame:
    """Days of stock left per product at its recent average daily units."""
    return reports.stock_cover_days(Run(spark, data_dir).star, as_of, days)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's sales less refunds on their own orders."""
    return reports.customer_lifetime_value(Run(spark, data_dir).star)


def payment_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments by reason: count, amount and share."""
    return reports.payment_failure_reasons(Run(spark, data_dir).clean("payments"))


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment volume, amount and success rate per provider."""
    return reports.provider_performance(Run(spark, data_dir).clean("payments"))


def product_return_rates(spark: SparkSession, data_dir: str, limit: float = 0.05) -> DataFrame:
    """Per product: lines sold and returned, return rate, refund cost, flag."""
    return reports.product_return_rates(Run(spark, data_dir).star, limit)


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at or below reorder level, with the gap."""
    return reports.low_stock_products(Run(spark, data_dir).star)


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality index per category and calendar month."""
    return reports.seasonal_trends(Run(spark, data_dir).star)


# -- reference SQL ---------------------------------------------------------------
TOP_PRODUCTS_SQL = f"""WITH {STAR_CTES},
t AS (SELECT product_id, sum(sales_amount) AS total_sales FROM fact_sales GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS position,
       t.product_id, p.product_name, t.total_sales
FROM t LEFT JOIN dim_product p USING (product_id)
ORDER BY total_sales DESC, product_id LIMIT 10"""

GEO_SEGMENT_MIX_SQL = f"""WITH {STAR_CTES},
j AS (SELECT c.country, c.segment, f.sales_amount FROM fact_sales f JOIN dim_customer c USING (customer_id)),
t AS (SELECT sum(sales_amount) AS total FROM j)
SELECT 'country' AS level, country, CAST(NULL AS VARCHAR) AS segment, sum(sales_amount) AS sales,
       CAST(sum(sales_amount) AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) AS share FROM j GROUP BY country
UNION ALL
SELECT 'segment', NULL, segment, sum(sales_amount),
       CAST(sum(sales_amount) AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) FROM j GROUP BY segment"""

SALES_WEEKLY_SQL = f"""WITH {STAR_CTES}
SELECT d.year, d.week_of_year, sum(sales_amount) AS total_sales, sum(quantity) AS total_units,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY 1, 2"""

FORECAST_VS_ACTUAL_SQL = f"""WITH {STAR_CTES},
m AS (SELECT d.year, d.month, sum(sales_amount) AS actual FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY 1, 2),
f AS (SELECT a.year, a.month, a.actual,
        (SELECT avg(CAST(b.actual AS DOUBLE)) FROM m b WHERE b.month = a.month AND b.year < a.year) AS forecast
      FROM m a)
SELECT year, month, actual, forecast, CAST(actual AS DOUBLE) - forecast AS error,
       CASE WHEN actual = 0 THEN NULL ELSE abs(CAST(actual AS DOUBLE) - forecast) / CAST(actual AS DOUBLE) END AS abs_pct_error
FROM f"""

CHURN_CANDIDATES_SQL = f"""WITH {STAR_CTES},
l AS (SELECT customer_id, max(CAST(timezone('UTC', order_ts) AS DATE)) AS last_order_date FROM fact_sales
      WHERE CAST(timezone('UTC', order_ts) AS DATE) <= DATE '2026-12-31' GROUP BY 1)
SELECT customer_id, last_order_date, CAST(DATE '2026-12-31' - last_order_date AS INTEGER) AS days_since
FROM l WHERE DATE '2026-12-31' - last_order_date > 90"""

CUSTOMER_COHORTS_SQL = f"""WITH {STAR_CTES},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS DATE) AS m FROM fact_sales),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(DISTINCT a.customer_id) AS active_customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {STAR_CTES},
s AS (SELECT customer_id, sum(sales_amount) AS total_sales FROM fact_sales GROUP BY 1),
o AS (SELECT DISTINCT order_id, customer_id FROM fact_sales),
r AS (SELECT o.customer_id, sum(r.refund_amount) AS refunds FROM fact_returns r JOIN o USING (order_id) GROUP BY 1)
SELECT s.customer_id, s.total_sales, coalesce(r.refunds, 0) AS total_refunds,
       s.total_sales - coalesce(r.refunds, 0) AS lifetime_value
FROM s LEFT JOIN r USING (customer_id)"""

PAYMENT_FAILURE_REASONS_SQL = f"""WITH {STAR_CTES},
f AS (SELECT * FROM clean_payments WHERE payment_status = 'Failed')
SELECT failure_reason, count(*) AS failed_count, sum(amount) AS failed_amount,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY failure_reason"""

PROVIDER_PERFORMANCE_SQL = f"""WITH {STAR_CTES}
SELECT provider, count(*) AS payment_count, sum(amount) AS amount,
       count(*) FILTER (WHERE payment_status = 'Success') AS success_count,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failed_count,
       CAST(count(*) FILTER (WHERE payment_status = 'Success') AS DOUBLE) / count(*) AS success_rate
FROM clean_payments GROUP BY provider"""

PRODUCT_RETURN_RATES_SQL = f"""WITH {STAR_CTES},
s AS (SELECT product_id, count(DISTINCT order_item_id) AS items_sold FROM fact_sales GROUP BY 1),
r AS (SELECT product_id, count(DISTINCT order_item_id) AS n, sum(refund_amount) AS cost
      FROM fact_returns WHERE product_id IS NOT NULL GROUP BY 1)
SELECT s.product_id, s.items_sold, coalesce(r.n, 0) AS items_returned,
       CAST(coalesce(r.n, 0) AS DOUBLE) / s.items_sold AS return_rate,
       coalesce(r.cost, 0) AS refund_cost, CAST(coalesce(r.n, 0) AS DOUBLE) / s.items_sold > 0.05 AS high_return
FROM s LEFT JOIN r USING (product_id)"""

LOW_STOCK_PRODUCTS_SQL = f"""WITH {STAR_CTES}
SELECT product_id, product_name, category, current_qty, reorder_level,
       CAST(reorder_level - current_qty AS INTEGER) AS gap
FROM dim_product WHERE current_qty <= reorder_level"""

SEASONAL_TRENDS_SQL = f"""WITH {STAR_CTES},
m AS (SELECT p.category, d.year, d.month, sum(f.sales_amount) AS s
      FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_date d USING (date_key)
      GROUP BY ALL HAVING sum(f.sales_amount) <> 0),
c AS (SELECT category, avg(CAST(s AS DOUBLE)) AS cat_mean FROM m GROUP BY category)
SELECT m.category, m.month, avg(CAST(m.s AS DOUBLE)) AS avg_month_sales,
       avg(CAST(m.s AS DOUBLE)) / any_value(c.cat_mean) AS seasonal_index
FROM m JOIN c ON m.category IS NOT DISTINCT FROM c.category GROUP BY m.category, m.month"""

COHORT_REVENUE_SQL = f"""WITH {STAR_CTES},
a AS (SELECT customer_id, CAST(date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS DATE) AS m,
             sum(sales_amount) AS s FROM fact_sales GROUP BY 1, 2),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, sum(a.s) AS sales
FROM a JOIN c USING (customer_id) GROUP BY 1, 2"""

STOCK_COVER_DAYS_SQL = f"""WITH {STAR_CTES},
u AS (SELECT product_id, sum(quantity) AS units FROM fact_sales
      WHERE CAST(timezone('UTC', order_ts) AS DATE) > DATE '2026-12-31' - INTERVAL 28 DAY
        AND CAST(timezone('UTC', order_ts) AS DATE) <= DATE '2026-12-31' GROUP BY 1)
SELECT p.product_id, p.current_qty, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       u.units / 28.0 AS avg_daily_units,
       CASE WHEN u.units IS NULL OR u.units = 0 THEN NULL ELSE p.current_qty / (u.units / 28.0) END AS cover_days
FROM dim_product p LEFT JOIN u USING (product_id)"""
