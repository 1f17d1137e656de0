"""Row-level security jobs for one user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import security
from shoplake.plans.context import Run
from shoplake.plans.sqlparts import STAR_CTES
from shoplake.sources.extracts import ACCESS_GRANTS

DEFAULT_USER = "ops.lead@corp.example"


def rls_customers(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Customers the user may see."""
    run = Run(spark, data_dir)
    return security.rls_customers(run.dim_customer, run.extract(ACCESS_GRANTS), user)


def rls_sales(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Sales lines the user may see."""
    run = Run(spark, data_dir)
    return security.rls_sales(run.fact_sales, run.dim_customer, run.extract(ACCESS_GRANTS), user)


def rls_payments(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Payments of the orders whose sales lines the user may see (opt-in restriction)."""
    run = Run(spark, data_dir)
    return security.rls_by_orders(run.fact_payments, run.fact_sales, run.dim_customer,
                                  run.extract(ACCESS_GRANTS), user)


def rls_returns(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Returns of the orders whose sales lines the user may see (opt-in restriction)."""
    run = Run(spark, data_dir)
    return security.rls_by_orders(run.fact_returns, run.fact_sales, run.dim_customer,
                                  run.extract(ACCESS_GRANTS), user)


# -- reference SQL ---------------------------------------------------------------
def rls_customers_sql(user: str = DEFAULT_USER) -> str:
    return f"""WITH {STAR_CTES},
g AS (SELECT * FROM access_grants WHERE lower(trim(user_email)) = lower(trim('{user}')))
SELECT customer_id, country, segment FROM dim_customer c
WHERE EXISTS (SELECT 1 FROM g WHERE (g.access_type = 'COUNTRY' AND g.access_value = c.country)
   OR (g.access_type = 'SEGMENT' AND g.access_value = c.segment)
   OR (g.access_type = 'ALL' AND g.access_value = '*'))"""


def rls_sales_sql(user: str = DEFAULT_USER) -> str:
    return f"""WITH {STAR_CTES},
g AS (SELECT * FROM access_grants WHERE lower(trim(user_email)) = lower(trim('{user}'))),
v AS (SELECT customer_id FROM dim_customer c
      WHERE EXISTS (SELECT 1 FROM g WHERE (g.access_type = 'COUNTRY' AND g.access_value = c.country)
         OR (g.access_type = 'SEGMENT' AND g.access_value = c.segment)))
SELECT * FROM fact_sales f
WHERE EXISTS (SELECT 1 FROM g WHERE g.access_type = 'ALL' AND g.access_value = '*')
   OR f.customer_id IN (SELECT customer_id FROM v)"""


RLS_CUSTOMERS_SQL = rls_customers_sql()
RLS_SALES_SQL = rls_sales_sql()


RLS_PAYMENTS_SQL = f"""WITH {STAR_CTES}
SELECT * FROM fact_payments WHERE order_id IN (SELECT order_id FROM ({RLS_SALES_SQL}))"""
RLS_RETURNS_SQL = f"""WITH {STAR_CTES}
SELECT * FROM fact_returns WHERE order_id IN (SELECT order_id FROM ({RLS_SALES_SQL}))"""
