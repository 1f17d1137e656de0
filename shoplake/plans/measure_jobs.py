"""Measure jobs: KPI tables sliced by day, month or category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import measures
from shoplake.plans.context import Run
from shoplake.plans.sqlparts import STAR_CTES


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sales, distinct orders, units and average order value."""
    return measures.sales_kpis(Run(spark, data_dir).star)


def sales_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month- and year-to-date sales and month-to-date orders for every calendar day."""
    return measures.sales_to_date(Run(spark, data_dir).star)


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and orders against the same month a year earlier."""
    return measures.sales_year_over_year(Run(spark, data_dir).star)


def net_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales against the same month a year earlier."""
    return measures.net_sales_year_over_year(Run(spark, data_dir).star)


def sales_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer country's share of its month's sales."""
    return measures.sales_share_of_total(Run(spark, data_dir).star)


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product ranked by total sales."""
    return measures.product_sales_rank(Run(spark, data_dir).star)


def product_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product ranked by total sales within its category."""
    return measures.product_category_rank(Run(spark, data_dir).star)


def customer_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer ranked by total sales."""
    return measures.customer_sales_rank(Run(spark, data_dir).star)


def payment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment amounts, counts, success rate and shares."""
    return measures.payment_kpis(Run(spark, data_dir).star)


def return_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return counts, refunds and their ratios."""
    return measures.return_kpis(Run(spark, data_dir).star)


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock KPIs per product category."""
    return measures.inventory_kpis(Run(spark, data_dir).star)


def daily_pulse(spark: SparkSession, data_dir: str, as_of: date | str = date(2026, 12, 20)) -> DataFrame:
    """Today-versus-yesterday orders, sales, failed payments and returns."""
    return measures.daily_pulse(Run(spark, data_dir).star, as_of)


def exec_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly health score with payment and return risk flags."""
    return measures.exec_health(Run(spark, data_dir).star)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat customers and repeat rate."""
    return measures.customer_kpis(Run(spark, data_dir).star)


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per day with the exact line count."""
    return measures.approx_daily_buyers(Run(spark, data_dir).star)


# -- reference SQL ---------------------------------------------------------------
SALES_KPIS_SQL = f"""WITH {STAR_CTES}
SELECT d.full_date, sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS total_orders,
       sum(quantity) AS total_units,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_id) AS aov
FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY d.full_date"""

SALES_TO_DATE_SQL = f"""WITH {STAR_CTES},
lines AS (SELECT d.full_date, f.order_id, f.sales_amount FROM fact_sales f JOIN dim_date d USING (date_key))
SELECT d.full_date,
  (SELECT sum(sales_amount) FROM lines l WHERE l.full_date BETWEEN date_trunc('month', d.full_date) AND d.full_date) AS sales_mtd,
  (SELECT sum(sales_amount) FROM lines l WHERE l.full_date BETWEEN date_trunc('year', d.full_date) AND d.full_date) AS sales_ytd,
  (SELECT nullif(count(DISTINCT order_id), 0) FROM lines l WHERE l.full_date BETWEEN date_trunc('month', d.full_date) AND d.full_date) AS orders_mtd
FROM dim_date d"""

SALES_YEAR_OVER_YEAR_SQL = f"""WITH {STAR_CTES},
months AS (SELECT DISTINCT year, month FROM dim_date),
m AS (SELECT d.year, d.month, sum(sales_amount) AS sales, count(DISTINCT order_id) AS orders
      FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY 1, 2)
SELECT k.year, k.month, c.sales, p.sales AS sales_prior_year,
  CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL
       ELSE CAST(coalesce(c.sales, 0) - p.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) END AS sales_yoy_pct,
  c.orders, p.orders AS orders_prior_year,
  CASE WHEN p.orders IS NULL OR p.orders = 0 THEN NULL
       ELSE CAST(coalesce(c.orders, 0) - p.orders AS DOUBLE) / p.orders END AS orders_yoy_pct
FROM months k LEFT JOIN m c ON c.year = k.year AND c.month = k.month
LEFT JOIN m p ON p.year = k.year - 1 AND p.month = k.month"""

NET_SALES_YEAR_OVER_YEAR_SQL = f"""WITH {STAR_CTES},
months AS (SELECT DISTINCT year, month FROM dim_date),
s AS (SELECT d.year, d.month, sum(sales_amount) AS v FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY 1, 2),
r AS (SELECT d.year, d.month, sum(refund_amount) AS v FROM fact_returns JOIN dim_date d USING (date_key) GROUP BY 1, 2),
n AS (SELECT coalesce(s.year, r.year) AS year, coalesce(s.month, r.month) AS month,
             coalesce(s.v, 0) - coalesce(r.v, 0) AS net
      FROM s FULL OUTER JOIN r ON s.year = r.year AND s.month = r.month)
SELECT k.year, k.month, c.net AS net_sales, p.net AS net_sales_prior_year,
  CASE WHEN p.net IS NULL OR p.net = 0 THEN NULL
       ELSE CAST(coalesce(c.net, 0) - p.net AS DOUBLE) / CAST(p.net AS DOUBLE) END AS net_sales_yoy_pct
FROM months k LEFT JOIN n c ON c.year = k.year AND c.month = k.month
LEFT JOIN n p ON p.year = k.year - 1 AND p.month = k.month"""

SALES_SHARE_OF_TOTAL_SQL = f"""WITH {STAR_CTES},
g AS (SELECT d.year, d.month, c.country, sum(f.sales_amount) AS sales
      FROM fact_sales f JOIN dim_date d USING (date_key) LEFT JOIN dim_customer c USING (customer_id)
      GROUP BY ALL)
SELECT year, month, country, sales,
       CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM g"""

PRODUCT_SALES_RANK_SQL = f"""WITH {STAR_CTES},
t AS (SELECT p.product_id, coalesce(sum(f.sales_amount), 0) AS total_sales
      FROM dim_product p LEFT JOIN fact_sales f USING (product_id) GROUP BY p.product_id)
SELECT product_id, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM t"""

PRODUCT_CATEGORY_RANK_SQL = f"""WITH {STAR_CTES},
t AS (SELECT p.product_id, p.category, coalesce(sum(f.sales_amount), 0) AS total_sales
      FROM dim_product p LEFT JOIN fact_sales f USING (product_id) GROUP BY p.product_id, p.category)
SELECT product_id, category, total_sales,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS category_rank FROM t"""

CUSTOMER_SALES_RANK_SQL = f"""WITH {STAR_CTES},
t AS (SELECT c.customer_id, coalesce(sum(f.sales_amount), 0) AS total_sales
      FROM dim_customer c LEFT JOIN fact_sales f USING (customer_id) GROUP BY c.customer_id)
SELECT customer_id, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM t"""

PAYMENT_KPIS_SQL = f"""WITH {STAR_CTES},
g AS (SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
        sum(amount) AS payments_amount, avg(CAST(amount AS DOUBLE)) AS avg_payment_amount,
        count(*) AS n,
        nullif(count(*) FILTER (WHERE payment_status = 'Success'), 0) AS success_count,
        nullif(count(*) FILTER (WHERE payment_status = 'Failed'), 0) AS failed_count,
        sum(amount) FILTER (WHERE payment_status = 'Failed') AS failed_amount,
        sum(amount) FILTER (WHERE payment_status = 'Success') AS success_amount
      FROM fact_payments GROUP BY date_key)
SELECT full_date, payments_amount, avg_payment_amount, success_count, failed_count,
  CAST(success_count AS DOUBLE) / n AS success_rate, failed_amount,
  CASE WHEN payments_amount = 0 THEN NULL ELSE CAST(failed_amount AS DOUBLE) / CAST(payments_amount AS DOUBLE) END AS failed_amount_pct,
  CASE WHEN payments_amount = 0 THEN NULL ELSE CAST(success_amount AS DOUBLE) / CAST(payments_amount AS DOUBLE) END AS success_amount_pct
FROM g"""

RETURN_KPIS_SQL = f"""WITH {STAR_CTES},
r AS (SELECT date_key, count(*) AS return_count, sum(refund_amount) AS refund_amount FROM fact_returns GROUP BY 1),
s AS (SELECT date_key, sum(sales_amount) AS sales, count(DISTINCT order_item_id) AS lines,
             count(DISTINCT order_id) AS orders FROM fact_sales GROUP BY 1)
SELECT CAST(strptime(CAST(coalesce(r.date_key, s.date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
  r.return_count, r.refund_amount,
  CASE WHEN s.sales = 0 THEN NULL ELSE CAST(r.refund_amount AS DOUBLE) / CAST(s.sales AS DOUBLE) END AS refund_pct_of_sales,
  CAST(r.return_count AS DOUBLE) / s.lines AS return_rate,
  CAST(r.refund_amount AS DOUBLE) / s.orders AS refund_per_order,
  CAST(r.refund_amount AS DOUBLE) / r.return_count AS avg_refund
FROM r FULL OUTER JOIN s ON r.date_key = s.date_key"""

INVENTORY_KPIS_SQL = f"""WITH {STAR_CTES}
SELECT category, CAST(sum(current_qty) AS BIGINT) AS inventory_qty,
  nullif(count(*) FILTER (WHERE current_qty <= reorder_level), 0) AS products_below_reorder,
  CAST(nullif(count(*) FILTER (WHERE current_qty <= reorder_level), 0) AS DOUBLE) / count(*) AS products_at_risk_pct,
  CAST(sum(reorder_level - current_qty) FILTER (WHERE current_qty < reorder_level) AS BIGINT) AS reorder_gap_units,
  CASE WHEN count(*) FILTER (WHERE current_qty <= reorder_level) > 0 THEN 'Inventory Risk' ELSE 'OK' END AS flag_inventory
FROM dim_product GROUP BY category"""

DAILY_PULSE_SQL = f"""WITH {STAR_CTES},
k AS (SELECT DATE '2026-12-20' AS as_of, 20261220 AS t, 20261219 AS y),
s AS (SELECT nullif(count(DISTINCT order_id) FILTER (WHERE date_key = (SELECT t FROM k)), 0) AS ot,
             nullif(count(DISTINCT order_id) FILTER (WHERE date_key = (SELECT y FROM k)), 0) AS oy,
             sum(sales_amount) FILTER (WHERE date_key = (SELECT t FROM k)) AS st,
             sum(sales_amount) FILTER (WHERE date_key = (SELECT y FROM k)) AS sy FROM fact_sales),
p AS (SELECT nullif(count(*), 0) AS fp, sum(amount) AS fa FROM fact_payments
      WHERE date_key = (SELECT t FROM k) AND payment_status = 'Failed'),
r AS (SELECT nullif(count(*), 0) AS rt, sum(refund_amount) AS ra FROM fact_returns WHERE date_key = (SELECT t FROM k))
SELECT k.as_of, s.ot AS orders_today, s.oy AS orders_yesterday,
  CASE WHEN s.oy IS NULL OR s.oy = 0 THEN NULL ELSE CAST(coalesce(s.ot, 0) - s.oy AS DOUBLE) / s.oy END AS orders_dod_pct,
  s.st AS sales_today, s.sy AS sales_yesterday,
  CASE WHEN s.sy IS NULL OR s.sy = 0 THEN NULL ELSE CAST(coalesce(s.st, 0) - s.sy AS DOUBLE) / CAST(s.sy AS DOUBLE) END AS sales_dod_pct,
  p.fp AS failed_payments_today, p.fa AS failed_amount_today, r.rt AS returns_today, r.ra AS refund_amount_today
FROM k, s, p, r"""

EXEC_HEALTH_SQL = f"""WITH {STAR_CTES},
months AS (SELECT DISTINCT year, month FROM dim_date),
p AS (SELECT d.year, d.month, count(*) AS n, count(*) FILTER (WHERE payment_status = 'Success') AS ok
      FROM fact_payments JOIN dim_date d USING (date_key) GROUP BY 1, 2),
s AS (SELECT d.year, d.month, sum(sales_amount) AS v FROM fact_sales JOIN dim_date d USING (date_key) GROUP BY 1, 2),
r AS (SELECT d.year, d.month, sum(refund_amount) AS v FROM fact_returns JOIN dim_date d USING (date_key) GROUP BY 1, 2),
x AS (SELECT k.year, k.month, CAST(p.ok AS DOUBLE) / p.n AS success_rate,
        CASE WHEN s.v = 0 THEN NULL ELSE CAST(r.v AS DOUBLE) / CAST(s.v AS DOUBLE) END AS refund_share
      FROM months k LEFT JOIN p USING (year, month) LEFT JOIN s USING (year, month) LEFT JOIN r USING (year, month))
SELECT year, month, success_rate, refund_share,
  round(100 * (0.6 * success_rate + 0.4 * (1 - coalesce(refund_share, 0))), 1) AS health_score,
  CASE WHEN success_rate IS NULL OR success_rate < 0.95 THEN 'Payment Risk' ELSE 'OK' END AS flag_payments,
  CASE WHEN refund_share > 0.05 THEN 'Returns Risk' ELSE 'OK' END AS flag_returns
FROM x"""

CUSTOMER_KPIS_SQL = f"""WITH {STAR_CTES},
months AS (SELECT DISTINCT year, month FROM dim_date),
pc AS (SELECT d.year, d.month, customer_id FROM fact_sales JOIN dim_date d USING (date_key)
       GROUP BY 1, 2, 3 HAVING count(DISTINCT order_id) >= 2),
rc AS (SELECT year, month, count(*) AS n FROM pc GROUP BY 1, 2),
tc AS (SELECT count(*) AS total FROM dim_customer)
SELECT k.year, k.month, tc.total AS total_customers, nullif(rc.n, 0) AS repeat_customers,
       CAST(nullif(rc.n, 0) AS DOUBLE) / tc.total AS repeat_rate
FROM months k LEFT JOIN rc USING (year, month) CROSS JOIN tc"""


def kpi_table(spark: SparkSession, data_dir: str,
              measures_list: tuple[str, ...] = ("total_sales", "total_orders", "refund_amount",
                                                "payment_failed_count"),
              by: tuple[str, ...] = ("year", "month", "channel")) -> DataFrame:
    """Several measures side by side; each fact is sliced only by what relates to it."""
    from shoplake.operators.kpi import kpi_table as build
    return build(Run(spark, data_dir).star, list(measures_list), list(by))


KPI_TABLE_SQL = f"""WITH {STAR_CTES},
s AS (SELECT d.year, d.month, f.channel, sum(sales_amount) AS total_sales,
             nullif(count(DISTINCT order_id), 0) AS total_orders
      FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL),
r AS (SELECT d.year, d.month, sum(refund_amount) AS refund_amount FROM fact_returns JOIN dim_date d USING (date_key) GROUP BY ALL),
p AS (SELECT d.year, d.month, nullif(count(*) FILTER (WHERE payment_status = 'Failed'), 0) AS payment_failed_count
      FROM fact_payments JOIN dim_date d USING (date_key) GROUP BY ALL)
SELECT s.year, s.month, s.channel, s.total_sales, s.total_orders, r.refund_amount, p.payment_failed_count
FROM s LEFT JOIN r USING (year, month) LEFT JOIN p USING (year, month)"""
