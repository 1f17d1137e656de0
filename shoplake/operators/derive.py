"""Set-based derivations over order lines, orders, stock and keys."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators.ordering import dense_row_numbers

# Currency of a customer country (exact country text); anything else is USD.
COUNTRY_CURRENCY = {"UK": "GBP", "IN": "INR", "AU": "AUD", "CA": "CAD"}

# Business-key prefixes and zero-padding widths per entity.
BUSINESS_KEY_FORMATS = {"customer": ("CUST-", 7), "product": ("SKU-", 7), "order": ("ORD-", 9)}


def line_totals(latest_items: DataFrame) -> DataFrame:
    """Expected line total (price x quantity - discount, exact decimal, rounded
    half-up to cents) against the recorded total."""
    raw = F.col("unit_price") * F.col("quantity") - F.col("discount_amount")
    expected = F.round(raw, 2).try_cast("decimal(18,2)")
    return latest_items.select(
        "order_item_id", expected.alias("expected_line_total"),
        F.col("line_total").alias("recorded_line_total"),
        (expected == F.col("line_total")).alias("matches"))


def order_totals(clean_orders: DataFrame, clean_items: DataFrame, tax_rate: float = 0.08) -> DataFrame:
    """Recompute subtotal, tax, shipping (0 for 'Store') and total from clean lines.

    Lines are summed per order first, so the join meets one row per order.
    Orders without clean lines keep their recorded amounts.
    """
    sums = clean_items.groupBy("order_id").agg(F.sum("line_total").alias("_sub"))
    j = clean_orders.join(sums, "order_id", "left")
    has = F.col("_sub").isNotNull()
    rate = F.lit(Decimal(str(tax_rate)))
    sub = F.col("_sub").cast("decimal(18,2)")
    tax = F.round(F.col("_sub") * rate, 2).cast("decimal(18,2)")
    ship = F.when(F.col("channel") == "Store", F.lit(Decimal("0.00"))).otherwise(
        F.col("shipping_amount")).cast("decimal(18,2)")
    return j.select(
        "order_id",
        F.when(has, sub).otherwise(F.col("subtotal_amount")).alias("subtotal_amount"),
        F.when(has, tax).otherwise(F.col("tax_amount")).alias("tax_amount"),
        F.when(has, ship).otherwise(F.col("shipping_amount")).alias("shipping_amount"),
        F.when(has, (sub + tax + ship).cast("decimal(18,2)")).otherwise(F.col("total_amount"))
        .alias("total_amount"),
        has.alias("recomputed"))


def inventory_after_sales(dim_product: DataFrame, fact_sales: DataFrame, since: datetime) -> DataFrame:
    """Stock less units sold since ``since`` (any status), floored at zero."""
    sold = (fact_sales.filter(F.col("order_ts") >= ts_lit(since))
            .groupBy("product_id").agg(F.sum("quantity").alias("_u")))
    units = F.coalesce(F.col("_u"), F.lit(0)).cast("long")
    before = F.col("current_qty")
    return dim_product.join(sold, "product_id", "left").select(
        "product_id", before.alias("qty_before"), units.alias("units_sold"),
        F.when(before.isNull(), F.lit(None)).otherwise(F.greatest(before - units, F.lit(0)))
        .cast("long").alias("qty_after"))


def order_currency(clean_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Each clean order's customer country and that country's currency."""
    cust = silver_customers.select("customer_id", F.col("country_clean").alias("customer_country"))
    country = F.col("customer_country")
    currency = F.lit("USD")
    for code, cur in reversed(list(COUNTRY_CURRENCY.items())):
        currency = F.when(country == code, F.lit(cur)).otherwise(currency)
    return (clean_orders.select("order_id", "customer_id").join(cust, "customer_id", "left")
            .select("order_id", "customer_id", "customer_country", currency.alias("currency")))


def business_keys(ids: dict[str, DataFrame]) -> DataFrame:
    """Zero-padded business keys; ids wider than the pad are written in full."""
    out = None
    for entity, df in ids.items():
        prefix, width = BUSINESS_KEY_FORMATS[entity]
        part = (df.filter(F.col("id").isNotNull()).distinct()
                .select(F.lit(entity).alias("entity"), "id",
                        F.format_string(f"{prefix}%0{width}d", F.col("id")).alias("business_key")))
        out = part if out is None else out.unionByName(part)
    return out


def dense_row_ids(orders: DataFrame) -> DataFrame:
    """Gap-free 1..n numbers for distinct order ids in ascending order."""
    return dense_row_numbers(orders, "order_id")


def units_expanded(fact_sales: DataFrame) -> DataFrame:
    """One row per unit sold: lines with quantity n >= 1 give unit_no 1..n."""
    return (fact_sales.filter(F.col("quantity") >= 1)
            .select("order_item_id", "product_id",
                    F.explode(F.sequence(F.lit(1), F.col("quantity"))).alias("unit_no")))


def sample_orders(clean_orders: DataFrame, pct: float = 10.0, seed: int = 17) -> DataFrame:
    """Repeatable sample: an order is kept when a hash of (order_id, seed),
    mapped to [0, 1), falls below pct/100. The choice depends only on the
    key, pct and seed, and a smaller pct gives a subset of a larger one."""
    h = F.xxhash64(F.col("order_id"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return clean_orders.filter(u < F.lit(pct / 100.0)).select("order_id", "customer_id", "order_ts")
