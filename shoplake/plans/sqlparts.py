"""Shared fragments of the reference SQL kept beside the jobs.

The reference SQL states, in plain set-based SQL over the raw extracts, what a
job must return; tests run it on an embedded engine and compare. These
fragments spell out the silver rules once so every statement reads the same.
"""

from __future__ import annotations

import re

from shoplake.sources.extracts import EXTRACT_SCHEMAS


def columns(table: str) -> list[str]:
    """Column names of an extract, in declared order."""
    return re.findall(r"(?:^|,)\s*(\w+)\s", re.sub(r"\([^)]*\)", "", EXTRACT_SCHEMAS[table]))


def latest_sql(table: str, key: str, keep_null_keys: bool = True) -> str:
    """Latest state per non-null key (ties by column order, nulls lowest)."""
    cols = columns(table)
    order = ", ".join(["modified_ts DESC"] + [f"{c} DESC NULLS LAST" for c in cols
                                               if c != "modified_ts"])
    sql = (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER "
           f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {table} "
           f"WHERE {key} IS NOT NULL) WHERE rn = 1")
    if keep_null_keys:
        sql += f" UNION ALL SELECT DISTINCT * FROM {table} WHERE {key} IS NULL"
    return sql


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


# Quarantine rules per silver table, as SQL predicates.
RULES = {
    "inventory": "unit_price IS NULL OR unit_price <= 0 OR current_qty IS NULL OR current_qty < 0",
    "shop_orders": "order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL",
    "order_items": ("order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR "
                    "quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0"),
    "payments": "order_id IS NULL OR payment_ts IS NULL OR amount IS NULL OR amount <= 0",
    "product_returns": ("return_id IS NULL OR order_id IS NULL OR refund_amount IS NULL "
                        "OR refund_amount <= 0"),
}

KEYS = {"inventory": "product_id", "shop_orders": "order_id", "order_items": "order_item_id",
        "payments": "payment_id", "product_returns": "return_id", "customers": "customer_id"}


def silver_sql(table: str) -> str:
    """Latest states tagged with ``quarantined``."""
    return (f"SELECT *, COALESCE({RULES[table]}, TRUE) AS quarantined FROM "
            f"({latest_sql(table, KEYS[table])})")


def clean_sql(table: str) -> str:
    return f"SELECT * EXCLUDE (quarantined) FROM ({silver_sql(table)}) WHERE NOT quarantined"


# Common table expressions for the star schema, over the raw extracts.
STAR_CTES = f"""
clean_orders AS ({clean_sql('shop_orders')}),
clean_items AS ({clean_sql('order_items')}),
clean_payments AS ({clean_sql('payments')}),
clean_returns AS ({clean_sql('product_returns')}),
clean_inventory AS ({clean_sql('inventory')}),
fact_sales AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id,
         {date_key(utc_date('o.order_ts'))} AS date_key, i.quantity, i.unit_price,
         i.line_total AS sales_amount, o.channel, o.order_ts
  FROM clean_items i JOIN clean_orders o ON i.order_id = o.order_id),
fact_payments AS (
  SELECT payment_id, order_id, {date_key(utc_date('payment_ts'))} AS date_key, amount,
         payment_method, payment_status FROM clean_payments),
fact_returns AS (
  SELECT r.return_id, r.order_id, r.order_item_id, i.product_id,
         {date_key(utc_date('r.return_ts'))} AS date_key, r.refund_amount, r.return_reason,
         r.return_status
  FROM clean_returns r LEFT JOIN clean_items i ON r.order_item_id = i.order_item_id),
dim_product AS (
  SELECT product_id, sku, product_name, brand, category, unit_price, current_qty,
         reorder_level, status FROM clean_inventory),
cust_states AS (
  SELECT DISTINCT customer_id,
         CASE WHEN country IS NULL OR trim(country, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE country END AS country,
         CASE WHEN segment IS NULL OR trim(segment, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE segment END AS segment,
         modified_ts FROM customers),
cust_last AS (
  SELECT customer_id, arg_max(country, modified_ts) AS country,
         arg_max(segment, modified_ts) AS segment FROM cust_states GROUP BY customer_id),
cust_changes AS (
  SELECT customer_id, country, segment, modified_ts,
         lag(country || '||' || segment) OVER (PARTITION BY customer_id ORDER BY modified_ts) AS prev
  FROM cust_states),
dim_customer AS (
  SELECT c.customer_id, l.country, l.segment, max(c.modified_ts) AS effective_start_ts,
         CAST(NULL AS TIMESTAMPTZ) AS effective_end_ts, TRUE AS is_current
  FROM cust_changes c JOIN cust_last l USING (customer_id)
  WHERE c.prev IS NULL OR c.prev <> c.country || '||' || c.segment
  GROUP BY c.customer_id, l.country, l.segment),
span AS (SELECT min(date_key) AS lo, max(date_key) AS hi FROM fact_sales),
days AS (
  SELECT CAST(d AS DATE) AS full_date FROM span,
  range(CAST(strptime(CAST(lo AS VARCHAR), '%Y%m%d') AS DATE) - INTERVAL 30 DAY,
        CAST(strptime(CAST(hi AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 31 DAY,
        INTERVAL 1 DAY) t(d)),
dim_date AS (
  SELECT {date_key('full_date')} AS date_key, full_date, CAST(year(full_date) AS INTEGER) AS year,
         CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
         monthname(full_date) AS month_name, CAST(day(full_date) AS INTEGER) AS day_of_month,
         dayname(full_date) AS day_name,
         CAST(floor((dayofyear(full_date) + dayofweek(date_trunc('year', full_date)) + 1 - 2) / 7) + 1
              AS INTEGER) AS week_of_year
  FROM days)
"""
