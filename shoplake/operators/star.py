"""Gold star schema: calendar, product and customer dimensions; three facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import date_from_key, date_key, date_lit, utc_date, week_of_year

# Published warehouse tables: declared schema and the columns that must be set.
WAREHOUSE_TABLES = {
    "dim_date": ("date_key int, full_date date, year int, quarter int, month int, month_name string, "
                 "day_of_month int, day_name string, week_of_year int",
                 ["date_key", "full_date", "year", "quarter", "month", "month_name", "day_of_month",
                  "day_name", "week_of_year"]),
    "dim_product": ("product_id bigint, sku string, product_name string, brand string, category string, "
                    "unit_price decimal(18,2), current_qty int, reorder_level int, status string",
                    ["product_id"]),
    "dim_customer": ("customer_id bigint, country string, segment string, effective_start_ts timestamp, "
                     "effective_end_ts timestamp, is_current boolean", ["customer_id"]),
    "fact_sales": ("order_id bigint, order_item_id bigint, customer_id bigint, product_id bigint, "
                   "date_key int, quantity int, unit_price decimal(18,2), sales_amount decimal(18,2), "
                   "channel string, order_ts timestamp",
                   ["order_item_id", "order_id", "customer_id", "product_id", "date_key"]),
    "fact_payments": ("payment_id bigint, order_id bigint, date_key int, amount decimal(18,2), "
                      "payment_method string, payment_status string",
                      ["payment_id", "order_id", "date_key"]),
    "fact_returns": ("return_id bigint, order_id bigint, order_item_id bigint, product_id bigint, "
                     "date_key int, refund_amount decimal(18,2), return_reason string, return_status string",
                     ["return_id", "order_id", "date_key"]),
}

FACT_SALES_COLUMNS = ["order_id", "order_item_id", "customer_id", "product_id", "date_key",
                      "quantity", "unit_price", "sales_amount", "channel", "order_ts"]


@dataclass
class Star:
    """The published star schema: three dimensions and three facts."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame
    fact_payments: DataFrame
    fact_returns: DataFrame


def fact_sales(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Each clean line of a clean order, at order-line grain.

    Lines of missing or quarantined orders drop out of the inner join; every
    order status counts and currencies are kept as recorded.
    """
    orders = clean_orders.select("order_id", "customer_id", "channel", "order_ts")
    lines = clean_items.select("order_id", "order_item_id", "product_id", "quantity",
                               "unit_price", F.col("line_total").alias("sales_amount"))
    joined = lines.join(orders, "order_id", "inner")
    return joined.select(
        "order_id", "order_item_id", "customer_id", "product_id",
        date_key(utc_date("order_ts")).alias("date_key"),
        "quantity", "unit_price", "sales_amount", "channel", "order_ts")


def fact_payments(clean_payments: DataFrame) -> DataFrame:
    """One row per clean payment, dated by the UTC date of ``payment_ts``."""
    return clean_payments.select(
        "payment_id", "order_id", date_key(utc_date("payment_ts")).alias("date_key"),
        "amount", "payment_method", "payment_status")


def fact_returns(clean_returns: DataFrame, clean_items: DataFrame) -> DataFrame:
    """One row per clean return; product comes from its clean order line.

    Whole-order returns (no line) and returns of missing or quarantined lines
    are kept with a null product so that refunds still reconcile.
    """
    lines = clean_items.select("order_item_id", "product_id")
    # whole-order returns have no line; joined, they would all meet in one task
    with_line = clean_returns.filter("order_item_id IS NOT NULL").join(lines, "order_item_id", "left")
    whole = clean_returns.filter("order_item_id IS NULL").withColumn("product_id", F.lit(None).cast("long"))
    return (with_line.unionByName(whole)
            .select("return_id", "order_id", "order_item_id", "product_id",
                    date_key(utc_date("return_ts")).alias("date_key"),
                    "refund_amount", "return_reason", "return_status"))


def dim_product(clean_inventory: DataFrame) -> DataFrame:
    """Catalogue attributes with current stock, from clean inventory, unchanged."""
    return clean_inventory.select("product_id", "sku", "product_name", "brand", "category",
                                  "unit_price", "current_qty", "reorder_level", "status")


def dim_customer(current_customers: DataFrame) -> DataFrame:
    """Current customer versions only; history stays in silver."""
    return current_customers.select("customer_id", "country", "segment", "effective_start_ts",
                                    "effective_end_ts", "is_current")


def calendar_columns(d: F.Column) -> dict[str, F.Column]:
    """The calendar's attributes of a date."""
    return {"full_date": d, "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d),
            "month_name": F.date_format(d, "MMMM"), "day_of_month": F.dayofmonth(d),
            "day_name": F.date_format(d, "EEEE"), "week_of_year": week_of_year(d)}


def calendar(start: F.Column, end: F.Column, spark_df: DataFrame) -> DataFrame:
    """Calendar rows for every day in [start, end] (columns on a one-row frame)."""
    days = spark_df.select(F.explode(F.sequence(start, end, F.expr("interval 1 day")))
                           .alias("full_date"))
    d = F.col("full_date")
    return days.select(date_key(d).alias("date_key"),
                       *[c.alias(name) for name, c in calendar_columns(d).items()])


def _span_ends(today: date | str) -> tuple[F.Column, F.Column]:
    """First and last calendar day for the date keys ``lo`` and ``hi`` of the first and last sale."""
    t = date_lit(today)
    start = F.when(F.col("lo").isNull(), F.add_months(t, -12)).otherwise(F.date_sub(date_from_key("lo"), 30))
    end = F.when(F.col("hi").isNull(), F.date_add(t, 30)).otherwise(F.date_add(date_from_key("hi"), 30))
    return start, end


def daily_calendar(daily: DataFrame, sold: str, today: date | str = date(2027, 1, 1)) -> DataFrame:
    """The calendar with each day's totals from ``daily`` (one row per ``date_key``), null on other days.

    The span follows the days on which ``sold`` is not null; totals of days
    outside it drop out. Both come from one pass over ``daily``: its rows, no
    more than there are days, are gathered into one and dealt to the calendar.
    """
    day = F.when(F.col(sold).isNotNull(), F.col("date_key"))
    entry = F.struct(date_from_key("date_key"), F.struct(*[c for c in daily.columns if c != "date_key"]))
    one = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"), F.map_from_entries(F.collect_list(entry)).alias("totals"))
    days = F.transform(F.sequence(*_span_ends(today), F.expr("interval 1 day")),
                       lambda d: F.struct(d.alias("date"), F.try_element_at("totals", d).alias("totals")))
    d = F.col("day.date")
    return one.select(F.explode(days).alias("day")).select(
        date_key(d).alias("date_key"), *[c.alias(name) for name, c in calendar_columns(d).items()], "day.totals.*")


def dim_date(fact_sales_df: DataFrame, today: date | str = date(2027, 1, 1),
             *extra_dates: DataFrame) -> DataFrame:
    """Every day from the first sale date - 30 to the last + 30, inclusive.

    With no sales the span is ``today`` - 1 year to ``today`` + 30. The span is
    found with one global min/max aggregate (one row), then expanded with
    ``sequence``; the result is bounded by the number of days covered.
    Further one-column date frames (``date_key``) can widen the span.
    """
    keys = fact_sales_df.select("date_key")
    for extra in extra_dates:
        keys = keys.unionByName(extra.select("date_key"))
    span = keys.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    start, end = _span_ends(today)
    return calendar(start, end, span)


def dim_date_fiscal(dim_date_df: DataFrame, fiscal_start_month: int = 7) -> DataFrame:
    """Adds weekday number (Monday=1), weekend flag, fiscal year and quarter.

    A fiscal year starts on the first day of ``fiscal_start_month`` and is
    named by the calendar year in which it ends.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("fiscal_start_month must be 1..12")
    d = F.col("full_date")
    weekday = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    shift = 12 - fiscal_start_month + 1 if fiscal_start_month > 1 else 0
    shifted = F.add_months(d, shift)
    return dim_date_df.withColumns({
        "weekday_number": weekday,
        "is_weekend": weekday >= 6,
        "fiscal_year": F.year(shifted).cast("int"),
        "fiscal_quarter": F.quarter(shifted).cast("int"),
    })
