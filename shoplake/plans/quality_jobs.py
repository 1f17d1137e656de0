"""Data-quality report jobs over the latest source states."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import quality
from shoplake.operators.dedup import latest_per_key, latest_values
from shoplake.plans import sqlparts
from shoplake.plans.context import Run
from shoplake.sources.extracts import EXTRACT_KEYS


def _latest(run: Run, tables) -> dict[str, DataFrame]:
    return {t: latest_per_key(run.extract(t), EXTRACT_KEYS[t], keep_null_keys=False) for t in tables}


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest states lacking a field the rules require beyond quarantine."""
    run = Run(spark, data_dir)
    return quality.dq_required_fields(_latest(run, quality.REQUIRED_FIELDS))


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest states whose coded text is outside its allowed list."""
    run = Run(spark, data_dir)
    return quality.dq_allowed_values(_latest(run, {t for t, _ in quality.ALLOWED_VALUES}))


def dq_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest states with negative reorder levels, totals or discounts."""
    run = Run(spark, data_dir)
    return quality.dq_negative_amounts(_latest(run, quality.NON_NEGATIVE))


def dq_dates_out_of_range(spark: SparkSession, data_dir: str, lo: date | str = date(2025, 1, 1),
                          hi: date | str = date(2026, 12, 31)) -> DataFrame:
    """Business timestamps whose UTC date falls outside [lo, hi]."""
    run = Run(spark, data_dir)
    return quality.dq_dates_out_of_range(_latest(run, quality.BUSINESS_TIMES), lo, hi)


def dq_failed_without_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments without a failure reason."""
    run = Run(spark, data_dir)
    return quality.dq_failed_without_reason(_latest(run, ["payments"])["payments"])


def dq_quantity_outliers(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Order lines with an implausibly large quantity."""
    run = Run(spark, data_dir)
    return quality.dq_quantity_outliers(_latest(run, ["order_items"])["order_items"], limit)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys pointing to no parent, for all six relationships."""
    run = Run(spark, data_dir)
    extracts = {t: run.extract(t) for t in EXTRACT_KEYS}
    foreign = {}
    for child, fk, _ in quality.RELATIONSHIPS:
        foreign.setdefault(child, []).append(fk)
    latest = {t: latest_values(extracts[t], EXTRACT_KEYS[t], fks) for t, fks in foreign.items()}
    return quality.dq_orphan_keys(latest, extracts)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen in more than one row, with the number of distinct rows."""
    run = Run(spark, data_dir)
    return quality.dq_duplicate_keys({t: run.extract(t) for t in EXTRACT_KEYS})


# -- reference SQL ---------------------------------------------------------------
def _l(table: str) -> str:
    return f"({sqlparts.latest_sql(table, sqlparts.KEYS[table], keep_null_keys=False)})"


DQ_REQUIRED_FIELDS_SQL = f"""
SELECT 'inventory' AS table_name, product_id AS key_id, 'reorder_level' AS column_name FROM {_l('inventory')} WHERE reorder_level IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'order_status' FROM {_l('shop_orders')} WHERE order_status IS NULL
UNION ALL SELECT 'payments', payment_id, 'payment_method' FROM {_l('payments')} WHERE payment_method IS NULL
UNION ALL SELECT 'product_returns', return_id, 'order_item_id' FROM {_l('product_returns')} WHERE order_item_id IS NULL
UNION ALL SELECT 'product_returns', return_id, 'return_ts' FROM {_l('product_returns')} WHERE return_ts IS NULL
UNION ALL SELECT 'product_returns', return_id, 'return_status' FROM {_l('product_returns')} WHERE return_status IS NULL"""

DQ_ALLOWED_VALUES_SQL = f"""
SELECT 'shop_orders' AS table_name, order_id AS key_id, 'channel' AS column_name, channel AS bad_value FROM {_l('shop_orders')} WHERE channel NOT IN ('Web', 'Mobile', 'Store')
UNION ALL SELECT 'payments', payment_id, 'payment_status', payment_status FROM {_l('payments')} WHERE payment_status NOT IN ('Success', 'Failed', 'Pending')
UNION ALL SELECT 'payments', payment_id, 'payment_method', payment_method FROM {_l('payments')} WHERE payment_method NOT IN ('Card', 'PayLater', 'Wallet')
UNION ALL SELECT 'inventory', product_id, 'status', status FROM {_l('inventory')} WHERE status NOT IN ('Active', 'Inactive', 'Discontinued')
UNION ALL SELECT 'product_returns', return_id, 'return_status', return_status FROM {_l('product_returns')} WHERE return_status NOT IN ('Requested', 'Approved', 'Completed', 'Rejected')"""

DQ_NEGATIVE_AMOUNTS_SQL = f"""
SELECT 'inventory' AS table_name, product_id AS key_id, 'reorder_level' AS column_name, CAST(reorder_level AS DECIMAL(18,2)) AS value FROM {_l('inventory')} WHERE reorder_level < 0
UNION ALL SELECT 'shop_orders', order_id, 'total_amount', total_amount FROM {_l('shop_orders')} WHERE total_amount < 0
UNION ALL SELECT 'order_items', order_item_id, 'line_total', line_total FROM {_l('order_items')} WHERE line_total < 0
UNION ALL SELECT 'order_items', order_item_id, 'discount_amount', discount_amount FROM {_l('order_items')} WHERE discount_amount < 0"""

DQ_DATES_OUT_OF_RANGE_SQL = f"""
SELECT 'shop_orders' AS table_name, order_id AS key_id, 'order_ts' AS column_name, order_ts AS value FROM {_l('shop_orders')} WHERE {sqlparts.utc_date('order_ts')} NOT BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
UNION ALL SELECT 'payments', payment_id, 'payment_ts', payment_ts FROM {_l('payments')} WHERE {sqlparts.utc_date('payment_ts')} NOT BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
UNION ALL SELECT 'product_returns', return_id, 'return_ts', return_ts FROM {_l('product_returns')} WHERE {sqlparts.utc_date('return_ts')} NOT BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'"""

DQ_FAILED_WITHOUT_REASON_SQL = f"""
SELECT payment_id, order_id, payment_ts, amount, provider FROM {_l('payments')}
WHERE payment_status = 'Failed' AND failure_reason IS NULL"""

DQ_QUANTITY_OUTLIERS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity FROM {_l('order_items')} WHERE quantity > 1000"""

DQ_ORPHAN_KEYS_SQL = f"""
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, order_id AS child_id, customer_id AS missing_id
  FROM {_l('shop_orders')} WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id FROM {_l('order_items')} WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id FROM {_l('order_items')} WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL)
UNION ALL SELECT 'payments', 'order_id', payment_id, order_id FROM {_l('payments')} WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'product_returns', 'order_id', return_id, order_id FROM {_l('product_returns')} WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'product_returns', 'order_item_id', return_id, order_item_id FROM {_l('product_returns')} WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)"""

DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_id, count(*) AS row_count, "
    f"count(DISTINCT ({', '.join(sqlparts.columns(t))})) AS distinct_rows "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in EXTRACT_KEYS.items())
