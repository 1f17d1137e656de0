"""Row-level security: what a user may see under country, segment and
all-access grants.

The grants of one user are folded into a single row (lists of countries and
segments, and an all-access flag). That row is broadcast and every data row
is tested against it in place: no shuffle, no OR-join, and a customer
matched by several grants still appears once. These are filters for
reporting, not an access-control boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_grants(access: DataFrame, user: str) -> DataFrame:
    """One row: the user's granted countries, segments and all-access flag.

    E-mails match after trimming and ignoring case; types and values match
    exactly, so 'country' or 'REGION' grants and null values grant nothing.
    """
    mine = access.filter(F.lower(F.trim(F.col("user_email"))) == user.strip().lower())
    t, v = F.col("access_type"), F.col("access_value")
    return mine.agg(
        F.collect_set(F.when(t == "COUNTRY", v)).alias("countries"),
        F.collect_set(F.when(t == "SEGMENT", v)).alias("segments"),
        F.coalesce(F.max((t == "ALL") & (v == "*")), F.lit(False)).alias("all_access"),
    ).withColumn("_one", F.lit(1))


def _visible_flag() -> F.Column:
    return (F.col("all_access")
            | F.array_contains(F.col("countries"), F.col("country"))
            | F.array_contains(F.col("segments"), F.col("segment")))


def rls_customers(dim_customer: DataFrame, access: DataFrame, user: str) -> DataFrame:
    """Customers the user may see (union of the user's grants, no repeats)."""
    grants = F.broadcast(user_grants(access, user))
    return (dim_customer.withColumn("_one", F.lit(1)).join(grants, "_one")
            .filter(F.coalesce(_visible_flag(), F.lit(False)))
            .select("customer_id", "country", "segment"))


def rls_sales(fact_sales: DataFrame, dim_customer: DataFrame, access: DataFrame, user: str) -> DataFrame:
    """Sales lines of the customers the user may see; an all-access grant
    sees every line, including customers that are not current."""
    seen = rls_customers(dim_customer, access, user).select("customer_id", F.lit(True).alias("_seen"))
    grants = F.broadcast(user_grants(access, user).select("_one", "all_access"))
    return (fact_sales.join(seen, "customer_id", "left").withColumn("_one", F.lit(1)).join(grants, "_one")
            .filter(F.col("all_access") | F.col("_seen")).select(*fact_sales.columns))


def rls_by_orders(fact: DataFrame, fact_sales: DataFrame, dim_customer: DataFrame,
                  access: DataFrame, user: str) -> DataFrame:
    """Payments or returns of the orders in the user's visible sales lines.

    An opt-in: by default the payment and return facts are not restricted.
    Visible orders are reduced to distinct ids before the semi join.
    """
    orders = rls_sales(fact_sales, dim_customer, access, user).select("order_id").distinct()
    return fact.join(orders, "order_id", "left_semi").select(*fact.columns)
