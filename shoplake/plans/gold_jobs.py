"""Gold jobs: the star schema, its publication and the five reporting views."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import star as star_ops
from shoplake.operators import views
from shoplake.plans.context import DEFAULT_TODAY, Run
from shoplake.plans.sqlparts import STAR_CTES
from shoplake.sources.lake import Lake


def _publish(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Publish with the warehouse table's declared columns, types and required
    keys; facts are partitioned by month of their date key."""
    schema, required = star_ops.WAREHOUSE_TABLES[name]
    month_key = "date_key" if name.startswith("fact_") else None
    return Lake.for_source(spark, data_dir).publish(df, "gold", name, schema, required, month_key)


def dim_date(spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Calendar from 30 days before the first sale to 30 days after the last."""
    run = Run.collected(spark, data_dir, today=today)
    return _publish(spark, data_dir, run.dim_date, "dim_date")


def dim_date_fiscal(spark: SparkSession, data_dir: str, fiscal_start_month: int = 7) -> DataFrame:
    """Calendar with weekday number, weekend flag, fiscal year and quarter."""
    return star_ops.dim_date_fiscal(Run(spark, data_dir).dim_date, fiscal_start_month)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from clean inventory, published to the warehouse."""
    return _publish(spark, data_dir, Run.collected(spark, data_dir).dim_product, "dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of current versions, published to the warehouse."""
    return _publish(spark, data_dir, Run.collected(spark, data_dir).dim_customer, "dim_customer")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact at order-line grain: written to staging, then published."""
    staged = Lake.for_source(spark, data_dir).overwrite(Run.collected(spark, data_dir).fact_sales, "staging", "fact_sales")
    return _publish(spark, data_dir, staged, "fact_sales")


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact, published to the warehouse."""
    return _publish(spark, data_dir, Run.collected(spark, data_dir).fact_payments, "fact_payments")


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact with product from its order line, published to the warehouse."""
    return _publish(spark, data_dir, Run.collected(spark, data_dir).fact_returns, "fact_returns")


def published_star(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                   today: date = DEFAULT_TODAY) -> star_ops.Star:
    """Write all six star tables and return them read back from the warehouse."""
    run = Run.collected(spark, data_dir, run_ts, today)
    tables = {name: _publish(spark, data_dir, getattr(run, name), name)
              for name in star_ops.WAREHOUSE_TABLES if name != "dim_date"}
    dates = _publish(spark, data_dir, star_ops.dim_date(tables["fact_sales"], today), "dim_date")
    return star_ops.Star(dim_date=dates, **tables)


def star_schema_refresh(spark: SparkSession, data_dir: str,
                        run_ts: datetime | str | None = None) -> DataFrame:
    """Publish the star schema and its five views; one row per published table."""
    s = published_star(spark, data_dir, run_ts)
    lake = Lake.for_source(spark, data_dir)
    tables = {
        "dim_date": s.dim_date, "dim_product": s.dim_product, "dim_customer": s.dim_customer,
        "fact_sales": s.fact_sales, "fact_payments": s.fact_payments,
        "fact_returns": s.fact_returns,
        "sales_daily": lake.overwrite(views.sales_daily(s), "gold", "sales_daily"),
        "sales_monthly": lake.overwrite(views.sales_monthly(s), "gold", "sales_monthly"),
        "sales_by_channel": lake.overwrite(views.sales_by_channel(s), "gold", "sales_by_channel"),
        "customer_performance": lake.overwrite(views.customer_performance(s), "gold",
                                               "customer_performance"),
        "returns_summary": lake.overwrite(views.returns_summary(s), "gold", "returns_summary"),
    }
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by calendar, category, brand, country and segment."""
    return views.sales_daily(Run(spark, data_dir).star)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, units and distinct orders."""
    return views.sales_monthly(Run(spark, data_dir).star)


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, units and distinct orders by channel."""
    return views.sales_by_channel(Run(spark, data_dir).star)


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sales and units per current customer."""
    return views.customer_performance(Run(spark, data_dir).star)


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns and refunds by status and reason."""
    return views.returns_summary(Run(spark, data_dir).star)


# -- reference SQL ---------------------------------------------------------------
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_sales"
FACT_PAYMENTS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_payments"
FACT_RETURNS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_returns"
DIM_PRODUCT_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customer"
DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_date"
DIM_DATE_FISCAL_SQL = f"""WITH {STAR_CTES}
SELECT *, CAST(isodow(full_date) AS INTEGER) AS weekday_number, isodow(full_date) >= 6 AS is_weekend,
       CAST(CASE WHEN month >= 7 THEN year + 1 ELSE year END AS INTEGER) AS fiscal_year,
       CAST((((month - 7 + 12) % 12) // 3) + 1 AS INTEGER) AS fiscal_quarter
FROM dim_date"""
SALES_MONTHLY_SQL = f"""WITH {STAR_CTES}
SELECT d.year, d.month, d.month_name, sum(f.sales_amount) AS total_sales,
       sum(f.quantity) AS units_sold, count(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3"""
SALES_DAILY_SQL = f"""WITH {STAR_CTES}
SELECT d.full_date, d.year, d.month, d.month_name, p.category, p.brand, c.country, c.segment,
       sum(f.sales_amount) AS total_sales, sum(f.quantity) AS units_sold,
       count(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_product p USING (product_id)
JOIN dim_customer c USING (customer_id) GROUP BY ALL"""
SALES_BY_CHANNEL_SQL = f"""WITH {STAR_CTES}
SELECT d.full_date, f.channel, sum(f.sales_amount) AS total_sales, sum(f.quantity) AS units_sold,
       count(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL"""
CUSTOMER_PERFORMANCE_SQL = f"""WITH {STAR_CTES}
SELECT c.customer_id, c.country, c.segment, count(DISTINCT f.order_id) AS total_orders,
       sum(f.sales_amount) AS total_sales, sum(f.quantity) AS total_units
FROM fact_sales f JOIN dim_customer c USING (customer_id) GROUP BY ALL"""
RETURNS_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT d.full_date, r.return_status, r.return_reason, count(DISTINCT r.return_id) AS total_returns,
       sum(r.refund_amount) AS total_refund_amount
FROM fact_returns r JOIN dim_date d USING (date_key) GROUP BY ALL"""
