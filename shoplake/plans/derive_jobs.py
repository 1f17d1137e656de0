"""Derivation jobs over order lines, orders, stock and keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import derive
from shoplake.operators.dedup import latest_per_key
from shoplake.plans import sqlparts
from shoplake.plans.context import Run
from shoplake.plans.sqlparts import STAR_CTES
from shoplake.session import as_utc


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed line totals against recorded ones, with a match flag."""
    run = Run(spark, data_dir)
    return derive.line_totals(latest_per_key(run.extract("order_items"), "order_item_id",
                                             keep_null_keys=False))


def order_totals(spark: SparkSession, data_dir: str, tax_rate: float = 0.08) -> DataFrame:
    """Order amounts recomputed from clean lines."""
    run = Run(spark, data_dir)
    return derive.order_totals(run.clean("orders"), run.clean("order_items"), tax_rate)


def inventory_after_sales(spark: SparkSession, data_dir: str,
                          since: datetime | str = datetime(2026, 12, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Stock after units sold since a time, floored at zero."""
    run = Run(spark, data_dir)
    return derive.inventory_after_sales(run.dim_product, run.fact_sales, as_utc(since))


def order_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean order's customer country and currency."""
    run = Run(spark, data_dir)
    return derive.order_currency(run.clean("orders"), run.silver_customers)


def business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded customer, product and order keys."""
    run = Run(spark, data_dir)
    return derive.business_keys({
        "customer": run.extract("customers").select(F.col("customer_id").alias("id")),
        "product": run.extract("inventory").select(F.col("product_id").alias("id")),
        "order": run.extract("shop_orders").select(F.col("order_id").alias("id")),
    })


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free sequence numbers for orders in ascending key order."""
    return derive.dense_row_ids(Run(spark, data_dir).extract("shop_orders"))


def units_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit sold."""
    return derive.units_expanded(Run(spark, data_dir).fact_sales)


def sample_orders(spark: SparkSession, data_dir: str, pct: float = 10.0, seed: int = 17) -> DataFrame:
    """Repeatable key-hash sample of clean orders."""
    return derive.sample_orders(Run(spark, data_dir).clean("orders"), pct, seed)


# -- reference SQL ---------------------------------------------------------------
LINE_TOTALS_SQL = f"""
WITH l AS ({sqlparts.latest_sql('order_items', 'order_item_id', keep_null_keys=False)})
SELECT order_item_id, CAST(round(unit_price * quantity - discount_amount, 2) AS DECIMAL(18,2)) AS expected_line_total,
       line_total AS recorded_line_total,
       CAST(round(unit_price * quantity - discount_amount, 2) AS DECIMAL(18,2)) = line_total AS matches
FROM l"""

ORDER_TOTALS_SQL = f"""WITH {STAR_CTES},
s AS (SELECT order_id, sum(line_total) AS sub FROM clean_items GROUP BY 1),
x AS (SELECT o.*, s.sub, CAST(round(s.sub * 0.08, 2) AS DECIMAL(18,2)) AS tax,
             CASE WHEN o.channel = 'Store' THEN 0.00 ELSE o.shipping_amount END AS ship
      FROM clean_orders o LEFT JOIN s USING (order_id))
SELECT order_id,
  CASE WHEN sub IS NULL THEN subtotal_amount ELSE CAST(sub AS DECIMAL(18,2)) END AS subtotal_amount,
  CASE WHEN sub IS NULL THEN tax_amount ELSE tax END AS tax_amount,
  CASE WHEN sub IS NULL THEN shipping_amount ELSE CAST(ship AS DECIMAL(18,2)) END AS shipping_amount,
  CASE WHEN sub IS NULL THEN total_amount ELSE CAST(sub + tax + ship AS DECIMAL(18,2)) END AS total_amount,
  sub IS NOT NULL AS recomputed
FROM x"""

INVENTORY_AFTER_SALES_SQL = f"""WITH {STAR_CTES},
u AS (SELECT product_id, sum(quantity) AS units FROM fact_sales
      WHERE order_ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY 1)
SELECT p.product_id, p.current_qty AS qty_before, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       CAST(greatest(p.current_qty - coalesce(u.units, 0), 0) AS BIGINT) AS qty_after
FROM dim_product p LEFT JOIN u USING (product_id)"""

ORDER_CURRENCY_SQL = f"""WITH {STAR_CTES},
c AS (SELECT customer_id, CASE WHEN country IS NULL OR trim(country) = '' THEN 'Unknown' ELSE country END AS cc
      FROM ({sqlparts.latest_sql('customers', 'customer_id', keep_null_keys=False)}))
SELECT o.order_id, o.customer_id, c.cc AS customer_country,
  CASE c.cc WHEN 'UK' THEN 'GBP' WHEN 'IN' THEN 'INR' WHEN 'AU' THEN 'AUD' WHEN 'CA' THEN 'CAD' ELSE 'USD' END AS currency
FROM clean_orders o LEFT JOIN c USING (customer_id)"""

BUSINESS_KEYS_SQL = """
SELECT DISTINCT 'customer' AS entity, customer_id AS id, 'CUST-' || lpad(CAST(customer_id AS VARCHAR), greatest(7, CAST(length(CAST(customer_id AS VARCHAR)) AS INTEGER)), '0') AS business_key FROM customers WHERE customer_id IS NOT NULL
UNION ALL SELECT DISTINCT 'product', product_id, 'SKU-' || lpad(CAST(product_id AS VARCHAR), greatest(7, CAST(length(CAST(product_id AS VARCHAR)) AS INTEGER)), '0') FROM inventory WHERE product_id IS NOT NULL
UNION ALL SELECT DISTINCT 'order', order_id, 'ORD-' || lpad(CAST(order_id AS VARCHAR), greatest(9, CAST(length(CAST(order_id AS VARCHAR)) AS INTEGER)), '0') FROM shop_orders WHERE order_id IS NOT NULL"""

DENSE_ROW_IDS_SQL = """
SELECT order_id, row_number() OVER (ORDER BY order_id) AS row_num
FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)"""

UNITS_EXPANDED_SQL = f"""WITH {STAR_CTES}
SELECT order_item_id, product_id, CAST(u AS INTEGER) AS unit_no
FROM fact_sales, range(1, quantity + 1) t(u) WHERE quantity >= 1"""
