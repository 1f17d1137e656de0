"""Business measures over the star schema.

Filters flow one way, from dimensions to facts: dates slice all three facts,
customers and products slice sales only. Each fact is therefore aggregated on
its own and only the small aggregates are joined, never two raw facts.
A count or sum over no rows is blank (null), not 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import date_from_key, date_lit, date_key, growth, null_if_zero, safe_div
from shoplake.operators.ordering import rank_desc
from shoplake.operators.star import Star, daily_calendar
from shoplake.operators.views import MONEY, with_calendar

DEFAULT_TODAY = date(2027, 1, 1)


def _daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Per-day sales, distinct orders, units and distinct lines (one pass)."""
    return fact_sales.groupBy("date_key").agg(
        F.sum("sales_amount").alias("sales"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"))


def _monthly(star: Star, daily: DataFrame, *aggs: F.Column, sold: str = "orders") -> DataFrame:
    """Totals of every calendar month; the calendar's span comes from the daily totals themselves."""
    return daily_calendar(daily, sold, getattr(star, "today", DEFAULT_TODAY)).groupBy("year", "month").agg(*aggs)


def _stacked(*facts: DataFrame) -> DataFrame:
    """Daily totals of several facts side by side, one row per day."""
    rows = facts[0]
    for fact in facts[1:]:
        rows = rows.unionByName(fact, allowMissingColumns=True)
    return rows.groupBy("date_key").agg(*[F.sum(c).alias(c) for c in rows.columns if c != "date_key"])


def sales_kpis(star: Star) -> DataFrame:
    """Per day: sales, distinct orders, units and average order value."""
    daily = _daily_sales(star.fact_sales)
    return with_calendar(daily).select(
        "full_date", F.col("sales").alias("total_sales"), F.col("orders").alias("total_orders"),
        F.col("units").alias("total_units"), safe_div(F.col("sales"), F.col("orders")).alias("aov"))


def sales_to_date(star: Star) -> DataFrame:
    """Month-to-date and year-to-date sales and month-to-date orders for every
    calendar day; days without sales carry the running totals forward."""
    days = daily_calendar(_daily_sales(star.fact_sales), "orders", getattr(star, "today", DEFAULT_TODAY))
    upto = Window.unboundedPreceding
    mtd = Window.partitionBy("year", "month").orderBy("full_date").rowsBetween(upto, 0)
    ytd = Window.partitionBy("year").orderBy("full_date").rowsBetween(upto, 0)
    return days.select(
        "full_date",
        F.sum("sales").over(mtd).cast(MONEY).alias("sales_mtd"),
        F.sum("sales").over(ytd).cast(MONEY).alias("sales_ytd"),
        F.sum("orders").over(mtd).cast("long").alias("orders_mtd"))


def _with_prior_year(monthly: DataFrame, cols: list[str]) -> DataFrame:
    prior = monthly.select((F.col("year") + 1).alias("year"), "month",
                           *[F.col(c).alias(c + "_prior_year") for c in cols])
    return monthly.join(prior, ["year", "month"], "left")


def sales_year_over_year(star: Star) -> DataFrame:
    """Monthly sales and orders against the same month a year earlier."""
    monthly = _monthly(star, _daily_sales(star.fact_sales), F.sum("sales").cast(MONEY).alias("sales"),
                       F.sum("orders").alias("orders"))
    both = _with_prior_year(monthly, ["sales", "orders"])
    return both.select(
        "year", "month", "sales", "sales_prior_year",
        growth(F.col("sales"), F.col("sales_prior_year")).alias("sales_yoy_pct"),
        F.col("orders").cast("long").alias("orders"),
        F.col("orders_prior_year").cast("long").alias("orders_prior_year"),
        growth(F.col("orders"), F.col("orders_prior_year")).alias("orders_yoy_pct"))


def _daily_refunds(star: Star) -> DataFrame:
    return star.fact_returns.groupBy("date_key").agg(F.sum("refund_amount").alias("refunds"))


def _daily_amounts(star: Star) -> DataFrame:
    return star.fact_sales.groupBy("date_key").agg(F.sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("orders"))


def net_sales_year_over_year(star: Star) -> DataFrame:
    """Monthly net sales (sales by order date less refunds by return date)
    against the same month a year earlier."""
    net = F.when(F.sum("sales").isNull() & F.sum("refunds").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.sum("sales"), F.lit(0)) - F.coalesce(F.sum("refunds"), F.lit(0)))
    monthly = _monthly(star, _stacked(_daily_amounts(star), _daily_refunds(star)), net.cast("decimal(29,2)").alias("net_sales"))
    both = _with_prior_year(monthly, ["net_sales"])
    return both.select("year", "month", "net_sales", "net_sales_prior_year",
                       growth(F.col("net_sales"), F.col("net_sales_prior_year"))
                       .alias("net_sales_yoy_pct"))


def sales_share_of_total(star: Star) -> DataFrame:
    """Each customer country's share of a month's sales (non-current -> null country)."""
    per_customer = (with_calendar(star.fact_sales)
                    .groupBy("year", "month", "customer_id")
                    .agg(F.sum("sales_amount").alias("sales")))
    countries = star.dim_customer.select("customer_id", "country")
    by_country = (per_customer.join(countries, "customer_id", "left")
                  .groupBy("year", "month", "country").agg(F.sum("sales").cast(MONEY).alias("sales")))
    month_total = F.sum("sales").over(Window.partitionBy("year", "month"))
    return by_country.select("year", "month", "country", "sales",
                             safe_div(F.col("sales"), month_total).alias("share"))


def product_sales_rank(star: Star) -> DataFrame:
    """Every catalogue product ranked by total sales, descending (ties share)."""
    totals = star.fact_sales.groupBy("product_id").agg(F.sum("sales_amount").alias("s"))
    products = star.dim_product.select("product_id").join(totals, "product_id", "left")
    products = products.select("product_id", F.coalesce("s", F.lit(0)).cast("decimal(28,2)")
                               .alias("total_sales"))
    return rank_desc(products, "total_sales").select("product_id", "total_sales", "sales_rank")


def product_category_rank(star: Star) -> DataFrame:
    """Every catalogue product ranked by total sales within its category
    (exact text; null is its own category), ties sharing a rank."""
    totals = star.fact_sales.groupBy("product_id").agg(F.sum("sales_amount").alias("s"))
    products = star.dim_product.select("product_id", "category").join(totals, "product_id", "left")
    products = products.select("product_id", "category",
                               F.coalesce("s", F.lit(0)).cast("decimal(28,2)").alias("total_sales"))
    # null categories form one group: the key (is null, text) never merges
    # a null with any real value, and equi-joins on it match nulls too
    keyed = products.withColumns({"_cat_null": F.col("category").isNull(),
                                  "_cat": F.coalesce(F.col("category"), F.lit(""))})
    return (rank_desc(keyed, "total_sales", "category_rank", groups=["_cat_null", "_cat"])
            .select("product_id", "category", "total_sales", "category_rank"))


def customer_sales_rank(star: Star) -> DataFrame:
    """Every current customer ranked by total sales, descending (ties share)."""
    totals = star.fact_sales.groupBy("customer_id").agg(F.sum("sales_amount").alias("s"))
    customers = star.dim_customer.select("customer_id").join(totals, "customer_id", "left")
    customers = customers.select("customer_id", F.coalesce("s", F.lit(0)).cast("decimal(28,2)")
                                 .alias("total_sales"))
    return rank_desc(customers, "total_sales").select("customer_id", "total_sales", "sales_rank")


def payment_kpis(star: Star) -> DataFrame:
    """Per payment day: amounts, success/failure counts, success rate, shares."""
    status, amount = F.col("payment_status"), F.col("amount")
    daily = star.fact_payments.groupBy("date_key").agg(
        F.sum(amount).alias("payments_amount"),
        F.avg(amount.cast("double")).alias("avg_payment_amount"),
        F.count(F.lit(1)).alias("n"),
        null_if_zero(F.count_if(status == "Success")).alias("success_count"),
        null_if_zero(F.count_if(status == "Failed")).alias("failed_count"),
        F.sum(F.when(status == "Failed", amount)).alias("failed_amount"),
        F.sum(F.when(status == "Success", amount)).alias("success_amount"))
    return daily.select(
        date_from_key("date_key").alias("full_date"), "payments_amount", "avg_payment_amount",
        "success_count", "failed_count",
        safe_div(F.col("success_count"), F.col("n")).alias("success_rate"),
        "failed_amount",
        safe_div(F.col("failed_amount"), F.col("payments_amount")).alias("failed_amount_pct"),
        safe_div(F.col("success_amount"), F.col("payments_amount")).alias("success_amount_pct"))


def return_kpis(star: Star) -> DataFrame:
    """Per day with a sale or a return: return count, refunds and their ratios
    to that day's sales, sold lines and orders (returns not tied to sales)."""
    returns = star.fact_returns.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("return_count"), F.sum("refund_amount").alias("refund_amount"))
    sales = star.fact_sales.groupBy("date_key").agg(
        F.sum("sales_amount").alias("sales"), F.count("order_item_id").alias("lines"),
        F.countDistinct("order_id").alias("orders"))
    both = returns.join(sales, "date_key", "full_outer")
    refund = F.col("refund_amount")
    return both.select(
        date_from_key("date_key").alias("full_date"), "return_count", "refund_amount",
        safe_div(refund, F.col("sales")).alias("refund_pct_of_sales"),
        safe_div(F.col("return_count"), F.col("lines")).alias("return_rate"),
        safe_div(refund, F.col("orders")).alias("refund_per_order"),
        safe_div(refund, F.col("return_count")).alias("avg_refund"))


def inventory_kpis(star: Star) -> DataFrame:
    """Per category: units on hand, products at or below reorder level,
    share at risk, reorder gap and a risk flag."""
    qty, level = F.col("current_qty"), F.col("reorder_level")
    agg = star.dim_product.groupBy("category").agg(
        F.sum(qty).alias("inventory_qty"),
        null_if_zero(F.count_if(qty <= level)).alias("products_below_reorder"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(qty < level, level - qty)).alias("reorder_gap_units"))
    return agg.select(
        "category", F.col("inventory_qty").cast("long").alias("inventory_qty"),
        "products_below_reorder",
        safe_div(F.col("products_below_reorder"), F.col("n")).alias("products_at_risk_pct"),
        F.col("reorder_gap_units").cast("long").alias("reorder_gap_units"),
        F.when(F.coalesce(F.col("products_below_reorder"), F.lit(0)) > 0,
               F.lit("Inventory Risk")).otherwise(F.lit("OK")).alias("flag_inventory"))


def daily_pulse(star: Star, as_of: date | str = date(2026, 12, 20)) -> DataFrame:
    """Today-versus-yesterday figures for one day, as exactly one row.

    Each fact is filtered to the two date keys first (pushed to the scan) and
    reduced to a single aggregate row; the one-row results are then joined.
    """
    today = date_lit(as_of)
    k_today, k_yday = date_key(today), date_key(F.date_sub(today, 1))
    sales = star.fact_sales.filter(F.col("date_key").isin(k_today, k_yday)).agg(
        null_if_zero(F.count_distinct(F.when(F.col("date_key") == k_today, F.col("order_id"))))
        .alias("orders_today"),
        null_if_zero(F.count_distinct(F.when(F.col("date_key") == k_yday, F.col("order_id"))))
        .alias("orders_yesterday"),
        F.sum(F.when(F.col("date_key") == k_today, F.col("sales_amount"))).alias("sales_today"),
        F.sum(F.when(F.col("date_key") == k_yday, F.col("sales_amount"))).alias("sales_yesterday"))
    failed = (F.col("payment_status") == "Failed")
    pays = star.fact_payments.filter((F.col("date_key") == k_today) & failed).agg(
        null_if_zero(F.count(F.lit(1))).alias("failed_payments_today"),
        F.sum("amount").alias("failed_amount_today"))
    rets = star.fact_returns.filter(F.col("date_key") == k_today).agg(
        null_if_zero(F.count(F.lit(1))).alias("returns_today"),
        F.sum("refund_amount").alias("refund_amount_today"))
    one = (sales.withColumn("_one", F.lit(1))
           .join(pays.withColumn("_one", F.lit(1)), "_one")
           .join(rets.withColumn("_one", F.lit(1)), "_one"))
    return one.select(
        today.alias("as_of"), "orders_today", "orders_yesterday",
        growth(F.col("orders_today"), F.col("orders_yesterday")).alias("orders_dod_pct"),
        "sales_today", "sales_yesterday",
        growth(F.col("sales_today"), F.col("sales_yesterday")).alias("sales_dod_pct"),
        "failed_payments_today", "failed_amount_today", "returns_today", "refund_amount_today")


def exec_health(star: Star) -> DataFrame:
    """Monthly health score from payment success and refund share, with flags."""
    pays = star.fact_payments.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("payment_status") == "Success").alias("successes"))
    rate = safe_div(F.sum("successes"), F.sum("payments"))
    share = safe_div(F.sum("refunds"), F.sum("sales"))
    scored = _monthly(star, _stacked(_daily_amounts(star), _daily_refunds(star), pays),
                      rate.alias("success_rate"), share.alias("refund_share"))
    score = F.round(F.lit(100.0) * (F.lit(0.6) * F.col("success_rate") + F.lit(0.4)
                                    * (F.lit(1.0) - F.coalesce(F.col("refund_share"), F.lit(0.0)))), 1)
    return scored.select(
        "year", "month", "success_rate", "refund_share", score.alias("health_score"),
        F.when(F.col("success_rate").isNull() | (F.col("success_rate") < 0.95),
               F.lit("Payment Risk")).otherwise(F.lit("OK")).alias("flag_payments"),
        F.when(F.col("refund_share") > 0.05, F.lit("Returns Risk")).otherwise(F.lit("OK"))
        .alias("flag_returns"))


def customer_kpis(star: Star) -> DataFrame:
    """Monthly repeat customers (2+ distinct orders in the month) and their
    rate against all current customers."""
    total = star.dim_customer.agg(F.count(F.lit(1)).alias("total_customers"))
    per_customer = (star.fact_sales.groupBy((F.col("date_key") / 100).cast("int").alias("month_key"), "customer_id")
                    .agg(F.countDistinct("order_id").alias("orders"), F.min("date_key").alias("a"), F.max("date_key").alias("b")))
    repeat = per_customer.groupBy("month_key").agg(F.count_if(F.col("orders") >= 2).alias("n"), F.min("a").alias("a"), F.max("b").alias("b"))
    # on the month's first day with sales; its last one only marks the calendar's span
    days = repeat.select(F.inline(F.array(F.struct(F.col("a").alias("date_key"), F.col("n").alias("repeat_customers")),
                                          F.struct(F.col("b").alias("date_key"), F.lit(0).cast("long").alias("repeat_customers")))))
    m = (_monthly(star, _stacked(days), F.sum("repeat_customers").alias("repeat_customers"), sold="repeat_customers")
         .withColumn("_one", F.lit(1))
         .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one"))
    return m.select("year", "month", "total_customers",
                    null_if_zero(F.col("repeat_customers")).alias("repeat_customers"),
                    safe_div(null_if_zero(F.col("repeat_customers")), F.col("total_customers"))
                    .alias("repeat_rate"))


def approx_daily_buyers(star: Star, rsd: float = 0.0065) -> DataFrame:
    """Approximate distinct buyers per day (HyperLogLog++) and the exact line count.

    The sketch is merged map-side, so a day is never shuffled as raw ids.
    """
    daily = star.fact_sales.groupBy("date_key").agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"),
        F.count(F.lit(1)).alias("lines"))
    return with_calendar(daily).select(
        "full_date", F.col("buyers").cast("long").alias("buyers"), "lines")
