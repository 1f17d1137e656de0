"""Silver layer: latest state per key, standardised types, quality split.

Each ``silver_*`` function returns the clean and quarantine rows of one
extract together, told apart by the boolean ``quarantined`` column, so a job
can write both tables from one pass (see :mod:`shoplake.plans.silver_jobs`).
Orders, lines and returns without a key are always quarantined; who only wants
clean rows turns ``keep_null_keys`` off and saves a scan for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import blank_to_unknown, ts_lit, utc_date
from shoplake.operators.dedup import latest_per_key, tag_quarantine

# Quality-rule names per silver table, as written to the issue log.
ISSUE_RULES = {
    "inventory": "invalid_inventory",
    "orders": "invalid_orders",
    "order_items": "invalid_order_items",
    "payments": "invalid_payments",
    "returns": "invalid_refunds",
}


def _finish(df: DataFrame, run_ts: datetime) -> DataFrame:
    cols = [c for c in df.columns if c != "quarantined"]
    return df.select(*cols, ts_lit(run_ts).alias("silver_ingest_ts"), "quarantined")


def inventory_rules(df: DataFrame):
    p, q = F.col("unit_price"), F.col("current_qty")
    return p.isNull() | (p <= 0) | q.isNull() | (q < 0)


def order_rules(df: DataFrame):
    return F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("order_ts").isNull()


def order_item_rules(df: DataFrame):
    q, p = F.col("quantity"), F.col("unit_price")
    return (F.col("order_item_id").isNull() | F.col("order_id").isNull()
            | F.col("product_id").isNull() | q.isNull() | (q <= 0) | p.isNull() | (p <= 0))


def payment_rules(df: DataFrame):
    a = F.col("amount")
    return F.col("order_id").isNull() | F.col("payment_ts").isNull() | a.isNull() | (a <= 0)


def return_rules(df: DataFrame):
    r = F.col("refund_amount")
    return F.col("return_id").isNull() | F.col("order_id").isNull() | r.isNull() | (r <= 0)


def silver_inventory(inventory: DataFrame, run_ts: datetime) -> DataFrame:
    """Latest state per product; bad price (null, <= 0) or stock (null, < 0) is quarantined."""
    latest = latest_per_key(inventory, "product_id")
    return _finish(tag_quarantine(latest, inventory_rules(latest)), run_ts)


def silver_orders(orders: DataFrame, run_ts: datetime, keep_null_keys: bool = True) -> DataFrame:
    """Latest state per order plus its UTC ``order_date``; missing id, customer or time is bad."""
    latest = latest_per_key(orders, "order_id", keep_null_keys=keep_null_keys)
    tagged = tag_quarantine(latest.withColumn("order_date", utc_date("order_ts")),
                            order_rules(latest))
    return _finish(tagged, run_ts)


def silver_order_items(items: DataFrame, run_ts: datetime, keep_null_keys: bool = True) -> DataFrame:
    """Latest state per line; missing ids, non-positive or missing quantity or price are bad."""
    latest = latest_per_key(items, "order_item_id", keep_null_keys=keep_null_keys)
    return _finish(tag_quarantine(latest, order_item_rules(latest)), run_ts)


def silver_payments(payments: DataFrame, run_ts: datetime, keep_null_keys: bool = True) -> DataFrame:
    """Latest state per payment; missing order or time, or amount null or <= 0, is bad."""
    latest = latest_per_key(payments, "payment_id", keep_null_keys=keep_null_keys)
    return _finish(tag_quarantine(latest, payment_rules(latest)), run_ts)


def silver_returns(returns: DataFrame, run_ts: datetime, keep_null_keys: bool = True) -> DataFrame:
    """Latest state per return; missing ids or refund null or <= 0 is bad."""
    latest = latest_per_key(returns, "return_id", keep_null_keys=keep_null_keys)
    return _finish(tag_quarantine(latest, return_rules(latest)), run_ts)


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Add ``country_clean`` and ``segment_clean``: blank or null becomes 'Unknown'."""
    return df.withColumns({
        "country_clean": blank_to_unknown("country"),
        "segment_clean": blank_to_unknown("segment"),
    })


def silver_customers(customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Latest state per customer with cleaned country and segment; nothing is quarantined."""
    latest = latest_per_key(customers, "customer_id", keep_null_keys=False)
    return clean_customer_columns(latest).withColumn("silver_ingest_ts", ts_lit(run_ts))


def clean_rows(silver: DataFrame) -> DataFrame:
    """The clean table of a tagged silver result."""
    return silver.filter(~F.col("quarantined")).drop("quarantined")


def quarantine_rows(silver: DataFrame) -> DataFrame:
    """The quarantine table of a tagged silver result."""
    return silver.filter(F.col("quarantined")).drop("quarantined")
