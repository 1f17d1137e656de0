"""Report analyses: rankings, mixes, trends, cohorts and per-entity summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import date_lit, safe_div, utc_date
from shoplake.operators.star import Star
from shoplake.operators.views import MONEY, with_calendar


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products, ties broken by product id.

    ``orderBy().limit(n)`` plans as a distributed top-k: each task keeps
    only ``n`` rows, so the numbering window sees at most ``n`` rows.
    """
    totals = star.fact_sales.groupBy("product_id").agg(F.sum("sales_amount").alias("total_sales"))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("product_id").asc()).limit(n)
    names = star.dim_product.select("product_id", "product_name")
    pos = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("product_id")))
    return (top.join(names, "product_id", "left")
            .select(pos.cast("int").alias("position"), "product_id", "product_name", "total_sales"))


def geo_segment_mix(star: Star) -> DataFrame:
    """Sales and share by customer country and, separately, by segment.

    One grouping-sets aggregate over sales pre-reduced per customer.
    """
    per_customer = star.fact_sales.groupBy("customer_id").agg(F.sum("sales_amount").alias("s"))
    joined = per_customer.join(star.dim_customer.select("customer_id", "country", "segment"),
                               "customer_id", "inner")
    sets = (joined.groupingSets([["country"], ["segment"]], "country", "segment")
            .agg(F.sum("s").cast(MONEY).alias("sales"), F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("segment"))
    total = F.sum("sales").over(Window.partitionBy("_gid"))
    return sets.select(level.alias("level"), "country", "segment", "sales",
                       safe_div(F.col("sales"), total).alias("share"))


def sales_weekly(star: Star) -> DataFrame:
    """Sales, units and distinct orders per (year, Sunday-start week)."""
    daily = star.fact_sales.groupBy("date_key").agg(
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("u"),
        F.countDistinct("order_id").alias("o"))
    return (with_calendar(daily).groupBy("year", "week_of_year")
            .agg(F.sum("s").cast(MONEY).alias("total_sales"), F.sum("u").alias("total_units"),
                 F.sum("o").alias("total_orders")))


def monthly_sales(star: Star) -> DataFrame:
    return (with_calendar(star.fact_sales.groupBy("date_key").agg(F.sum("sales_amount").alias("s")))
            .groupBy("year", "month").agg(F.sum("s").cast(MONEY).alias("actual")))


def forecast_vs_actual(star: Star) -> DataFrame:
    """Monthly sales against the mean of the same calendar month in earlier years."""
    earlier = (Window.partitionBy("month").orderBy("year")
               .rowsBetween(Window.unboundedPreceding, -1))
    m = monthly_sales(star).withColumn("forecast", F.avg(F.col("actual").cast("double")).over(earlier))
    error = F.col("actual").cast("double") - F.col("forecast")
    return m.select("year", "month", "actual", "forecast", error.alias("error"),
                    safe_div(F.abs(error), F.col("actual")).alias("abs_pct_error"))


def churn_candidates(star: Star, as_of: date | str = date(2026, 12, 31), days: int = 90) -> DataFrame:
    """Buyers whose last order date is more than ``days`` before ``as_of``."""
    ref = date_lit(as_of)
    last = (star.fact_sales.select("customer_id", utc_date("order_ts").alias("d"))
            .filter(F.col("d") <= ref)
            .groupBy("customer_id").agg(F.max("d").alias("last_order_date")))
    since = F.datediff(ref, F.col("last_order_date"))
    return last.filter(since > days).select("customer_id", "last_order_date",
                                            since.cast("int").alias("days_since"))


def customer_cohorts(star: Star) -> DataFrame:
    """Active customers by first-order month and months since that month.

    Lines are reduced to distinct (customer, month) pairs first; the cohort
    window then runs over at most one row per month per customer.
    """
    active = (star.fact_sales.select("customer_id",
                                     F.trunc(utc_date("order_ts"), "month").alias("m"))
              .distinct())
    cohort = F.min("m").over(Window.partitionBy("customer_id"))
    tagged = active.withColumn("cohort_month", cohort)
    months = F.months_between("m", "cohort_month").cast("int")
    return (tagged.groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def cohort_revenue(star: Star) -> DataFrame:
    """Sales and active customers by first-order month and months since it.

    Lines are reduced to (customer, month) sales first, so the cohort window
    runs over at most one row per month per customer.
    """
    monthly = (star.fact_sales.groupBy("customer_id",
                                       F.trunc(utc_date("order_ts"), "month").alias("m"))
               .agg(F.sum("sales_amount").alias("s")))
    tagged = monthly.withColumn("cohort_month", F.min("m").over(Window.partitionBy("customer_id")))
    months = F.months_between("m", "cohort_month").cast("int")
    return (tagged.groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("s").alias("sales")))


def stock_cover_days(star: Star, as_of: date | str = date(2026, 12, 31), days: int = 28) -> DataFrame:
    """Days of stock left per catalogue product at its average daily units
    sold over the ``days`` days up to ``as_of`` (null when nothing sold)."""
    end = date_lit(as_of)
    d = utc_date("order_ts")
    sold = (star.fact_sales.filter((d > F.date_sub(end, days)) & (d <= end))
            .groupBy("product_id").agg(F.sum("quantity").alias("_u")))
    rate = F.col("_u").cast("double") / F.lit(float(days))
    return (star.dim_product.select("product_id", "current_qty").join(sold, "product_id", "left")
            .select("product_id", "current_qty",
                    F.coalesce(F.col("_u"), F.lit(0)).cast("long").alias("units_sold"),
                    rate.alias("avg_daily_units"),
                    safe_div(F.col("current_qty"), rate).alias("cover_days")))


def customer_lifetime_value(star: Star) -> DataFrame:
    """Each buyer's sales less refunds of returns on that buyer's own orders."""
    by_order = star.fact_sales.groupBy("order_id", "customer_id").agg(
        F.sum("sales_amount").alias("s"))
    refunds = star.fact_returns.groupBy("order_id").agg(F.sum("refund_amount").alias("r"))
    per = by_order.join(refunds, "order_id", "left").groupBy("customer_id").agg(
        F.sum("s").cast(MONEY).alias("total_sales"), F.sum("r").alias("total_refunds"))
    refunds_col = F.coalesce(F.col("total_refunds"), F.lit(0)).cast("decimal(28,2)")
    return per.select("customer_id", "total_sales", refunds_col.alias("total_refunds"),
                      (F.col("total_sales") - refunds_col).cast("decimal(29,2)")
                      .alias("lifetime_value"))


def payment_failure_reasons(clean_payments: DataFrame) -> DataFrame:
    """Failed payments per reason (exact text): count, amount and share."""
    failed = clean_payments.filter(F.col("payment_status") == "Failed")
    g = failed.groupBy("failure_reason").agg(F.count(F.lit(1)).alias("failed_count"),
                                             F.sum("amount").alias("failed_amount"))
    total = failed.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return (g.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("failure_reason", "failed_count", "failed_amount",
                    safe_div(F.col("failed_count"), F.col("_all")).alias("share")))


def provider_performance(clean_payments: DataFrame) -> DataFrame:
    """Payment count, amount, successes, failures and success rate per provider."""
    s = F.col("payment_status")
    g = clean_payments.groupBy("provider").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("amount"),
        F.count_if(s == "Success").alias("success_count"),
        F.count_if(s == "Failed").alias("failed_count"))
    return g.withColumn("success_rate", safe_div(F.col("success_count"), F.col("payment_count")))


def product_return_rates(star: Star, limit: float = 0.05) -> DataFrame:
    """Lines sold and returned per product with return rate, refund cost and a flag."""
    sold = star.fact_sales.groupBy("product_id").agg(
        F.count("order_item_id").alias("items_sold"))
    returned = (star.fact_returns.filter(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.countDistinct("order_item_id").alias("items_returned"),
                                           F.sum("refund_amount").alias("refund_cost")))
    j = sold.join(returned, "product_id", "left")
    items_returned = F.coalesce(F.col("items_returned"), F.lit(0)).cast("long")
    rate = safe_div(items_returned, F.col("items_sold"))
    return j.select("product_id", "items_sold", items_returned.alias("items_returned"),
                    rate.alias("return_rate"),
                    F.coalesce(F.col("refund_cost"), F.lit(0)).cast("decimal(28,2)").alias("refund_cost"),
                    (rate > F.lit(limit)).alias("high_return"))


def low_stock_products(star: Star) -> DataFrame:
    """Products at or below their reorder level, with the gap."""
    return (star.dim_product.filter(F.col("current_qty") <= F.col("reorder_level"))
            .select("product_id", "product_name", "category", "current_qty", "reorder_level",
                    (F.col("reorder_level") - F.col("current_qty")).cast("int").alias("gap")))


def seasonal_trends(star: Star) -> DataFrame:
    """Per category and calendar month: mean monthly sales over the category's
    mean monthly sales (the seasonality index)."""
    per_day = star.fact_sales.groupBy("date_key", "product_id").agg(F.sum("sales_amount").alias("s"))
    cats = star.dim_product.select("product_id", "category")
    monthly = (with_calendar(per_day.join(cats, "product_id", "inner"))
               .groupBy("category", "year", "month").agg(F.sum("s").alias("s"))
               .filter(F.col("s") != 0))
    by_month = monthly.groupBy("category", "month").agg(
        F.avg(F.col("s").cast("double")).alias("avg_month_sales"),
        F.sum(F.col("s").cast("double")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    cat = Window.partitionBy("category")
    cat_mean = F.sum("_sum").over(cat) / F.sum("_n").over(cat)
    return by_month.select("category", "month", "avg_month_sales",
                           safe_div(F.col("avg_month_sales"), cat_mean).alias("seasonal_index"))
