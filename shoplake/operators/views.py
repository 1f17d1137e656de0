"""The five reporting views over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import date_from_key
from shoplake.operators.star import Star, calendar_columns


# Money sums; summing sums would widen the type further.
MONEY = "decimal(28,2)"


def calendar_join(fact: DataFrame, dim_date: DataFrame, how: str = "inner") -> DataFrame:
    """Join a fact to the calendar on ``date_key``.

    The calendar holds one row per day of a bounded span (a few hundred to a
    few thousand rows), so it is broadcast and the fact is never shuffled.
    """
    return fact.join(F.broadcast(dim_date), "date_key", how)


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add the calendar's attributes to rows of the sales fact, by ``date_key``.

    Every sale lies inside the calendar, whose span is taken from the sales, so
    no join is needed and the fact isn't read a second time for the span.
    """
    return sales.withColumns(calendar_columns(date_from_key("date_key")))


def _sales_aggs(units_name: str = "units_sold"):
    return [F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias(units_name),
            F.countDistinct("order_id").alias("total_orders")]


def sales_daily(star: Star) -> DataFrame:
    """Sales, units and distinct orders by day, calendar attributes, product
    category and brand, and current-customer country and segment."""
    products = star.dim_product.select("product_id", "category", "brand")
    customers = star.dim_customer.select("customer_id", "country", "segment")
    joined = (with_calendar(star.fact_sales)
              .join(products, "product_id", "inner")
              .join(customers, "customer_id", "inner"))
    return (joined.groupBy("full_date", "year", "month", "month_name", "category", "brand",
                           "country", "segment")
            .agg(*_sales_aggs()))


def sales_monthly(star: Star) -> DataFrame:
    """Sales, units and distinct orders per calendar month.

    Lines are first reduced to one row per day (an order has a single date,
    so distinct orders add up across days); only those day rows roll up to
    months.
    """
    daily = star.fact_sales.groupBy("date_key").agg(*_sales_aggs())
    return (with_calendar(daily)
            .groupBy("year", "month", "month_name")
            .agg(F.sum("total_sales").cast(MONEY).alias("total_sales"),
                 F.sum("units_sold").alias("units_sold"),
                 F.sum("total_orders").alias("total_orders")))


def sales_by_channel(star: Star) -> DataFrame:
    """Sales, units and distinct orders per day and channel (exact text)."""
    daily = star.fact_sales.groupBy("date_key", "channel").agg(*_sales_aggs())
    return (with_calendar(daily)
            .select("full_date", "channel", "total_sales", "units_sold", "total_orders"))


def customer_performance(star: Star) -> DataFrame:
    """Orders, sales and units per current customer that has sales."""
    per_customer = (star.fact_sales.groupBy("customer_id")
                    .agg(F.countDistinct("order_id").alias("total_orders"),
                         F.sum("sales_amount").alias("total_sales"),
                         F.sum("quantity").alias("total_units")))
    customers = star.dim_customer.select("customer_id", "country", "segment")
    return (per_customer.join(customers, "customer_id", "inner")
            .select("customer_id", "country", "segment", "total_orders", "total_sales",
                    "total_units"))


def returns_summary(star: Star) -> DataFrame:
    """Returns and refunds per day, status and reason; returns dated outside
    the calendar span drop out of the join."""
    daily = (star.fact_returns.groupBy("date_key", "return_status", "return_reason")
             .agg(F.count("return_id").alias("total_returns"),
                  F.sum("refund_amount").alias("total_refund_amount")))
    return (calendar_join(daily, star.dim_date)
            .select("full_date", "return_status", "return_reason", "total_returns",
                    "total_refund_amount"))
