"""Silver jobs: clean and quarantine tables, customer tables and the issue log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import history, quality, silver
from shoplake.plans import sqlparts
from shoplake.plans.context import Run
from shoplake.sources.lake import Lake

# silver table name, tagged-result attribute of Run, issue rule name
SILVER_TABLES = [
    ("inventory", "silver_inventory", silver.ISSUE_RULES["inventory"]),
    ("orders", "silver_orders", silver.ISSUE_RULES["orders"]),
    ("order_items", "silver_order_items", silver.ISSUE_RULES["order_items"]),
    ("payments", "silver_payments", silver.ISSUE_RULES["payments"]),
    ("returns", "silver_returns", silver.ISSUE_RULES["returns"]),
]


def write_silver(run: Run, lake: Lake, table: str, attr: str, rule: str,
                  log: bool = True) -> DataFrame:
    """Write clean and quarantine rows in one pass as the two partitions of
    the silver table, then append this table's issue-log row (or leave that
    to the caller, which can append several tables' rows at once)."""
    stored = lake.overwrite(getattr(run, attr), "silver", table, partition_by=["quarantined"])
    if log:
        lake.append(issue_row(stored, table, rule, run), "logs", "dq_issue_log")
    return stored


def issue_row(stored: DataFrame, table: str, rule: str, run: Run) -> DataFrame:
    return quality.issue_summary(silver.quarantine_rows(stored), table, rule, run.run_ts)


def _silver_job(table: str, attr: str, rule: str):
    def job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
        run = Run.collected(spark, data_dir, run_ts)
        stored = write_silver(run, Lake.for_source(spark, data_dir), table, attr, rule)
        return stored.select(*getattr(run, attr).columns)
    return job


silver_inventory = _silver_job(*SILVER_TABLES[0])
silver_inventory.__doc__ = "Clean and quarantined product states (latest per product)."
silver_orders = _silver_job(*SILVER_TABLES[1])
silver_orders.__doc__ = "Clean and quarantined orders (latest per order) with order date."
silver_order_items = _silver_job(*SILVER_TABLES[2])
silver_order_items.__doc__ = "Clean and quarantined order lines (latest per line)."
silver_payments = _silver_job(*SILVER_TABLES[3])
silver_payments.__doc__ = "Clean and quarantined payments (latest per payment)."
silver_returns = _silver_job(*SILVER_TABLES[4])
silver_returns.__doc__ = "Clean and quarantined returns (latest per return)."


def silver_customers(spark: SparkSession, data_dir: str,
                     run_ts: datetime | str | None = None) -> DataFrame:
    """Latest state per customer with blank country and segment as 'Unknown'."""
    run = Run.collected(spark, data_dir, run_ts)
    return Lake.for_source(spark, data_dir).overwrite(run.silver_customers, "silver", "customers")


def customer_history_rebuild(spark: SparkSession, data_dir: str,
                             run_ts: datetime | str | None = None) -> DataFrame:
    """Snapshot history: one open current version per customer, replaced each run."""
    run = Run.collected(spark, data_dir, run_ts)
    rebuilt = history.customer_history_rebuild(run.silver_customers, run.run_ts)
    return Lake.for_source(spark, data_dir).overwrite(rebuilt, "silver", "customer_history_snapshot")


def merge_history(lake: Lake, customers: DataFrame) -> DataFrame:
    """Add captured customer states to the stored ones and derive the history from all of them."""
    if lake.has_current("silver", "customer_states"):
        states = history.merge_states(lake.read_current("silver", "customer_states"), customers)
    else:
        states = history.customer_states(customers).distinct()
    states = lake.replace_version(states, "silver", "customer_states")
    return lake.replace_version(history.versions_from_states(states), "silver", "customer_history")


def customer_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history merged into the stored table (a rerun changes nothing)."""
    return merge_history(Lake.for_source(spark, data_dir), Run(spark, data_dir).extract("customers"))


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer versions of the stored type 2 history, brought up to date first."""
    return Lake.for_source(spark, data_dir).overwrite(
        history.customers_current(customer_history_changes(spark, data_dir)), "silver", "customers_current")


def current_version_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one current version in the stored history (none, if it is sound)."""
    lake = Lake.for_source(spark, data_dir)
    if not lake.has_current("silver", "customer_history"):
        customer_history_changes(spark, data_dir)
    return history.current_version_duplicates(lake.read_current("silver", "customer_history"))


def issue_log_rows(run: Run) -> DataFrame:
    """Issue-log rows of one silver run (tables without quarantined rows give none)."""
    out = None
    for table, attr, rule in SILVER_TABLES:
        row = quality.issue_summary(silver.quarantine_rows(getattr(run, attr)), table, rule,
                                    run.run_ts)
        out = row if out is None else out.unionByName(row)
    return out


def dq_issue_log(spark: SparkSession, data_dir: str,
                 run_ts: datetime | str | None = None) -> DataFrame:
    """Quarantine counts and samples of one silver run, appended to the issue log."""
    run = Run(spark, data_dir, run_ts)
    rows = issue_log_rows(run)
    Lake.for_source(spark, data_dir).append(rows, "logs", "dq_issue_log")
    return rows


def silver_refresh(spark: SparkSession, data_dir: str,
                   run_ts: datetime | str | None = None) -> DataFrame:
    """The whole silver run; returns one summary row per written table."""
    run = Run.collected(spark, data_dir, run_ts)
    lake = Lake.for_source(spark, data_dir)
    summary, issues = [], None
    for table, attr, rule in SILVER_TABLES:
        stored = write_silver(run, lake, table, attr, rule, log=False)
        row = issue_row(stored, table, rule, run)
        issues = row if issues is None else issues.unionByName(row)
        summary.append(stored.groupBy(F.lit(table).alias("table_name"))
                       .agg(F.count_if(~F.col("quarantined")).alias("clean_rows"),
                            F.count_if(F.col("quarantined")).alias("quarantined_rows")))
    lake.append(issues, "logs", "dq_issue_log")
    cust = lake.overwrite(run.silver_customers, "silver", "customers")
    hist = merge_history(lake, run.extract("customers"))
    current = lake.overwrite(history.customers_current(hist), "silver", "customers_current")
    for name, df in (("customers", cust), ("customer_history", hist),
                     ("customers_current", current)):
        summary.append(df.groupBy(F.lit(name).alias("table_name"))
                       .agg(F.count(F.lit(1)).alias("clean_rows"),
                            F.lit(0).cast("long").alias("quarantined_rows")))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


# -- reference SQL ---------------------------------------------------------------
RUN_TS_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

SILVER_ORDERS_SQL = (f"SELECT * EXCLUDE (quarantined), {sqlparts.utc_date('order_ts')} AS "
                     f"order_date, {RUN_TS_SQL} AS silver_ingest_ts, quarantined FROM "
                     f"({sqlparts.silver_sql('shop_orders')})")
SILVER_ORDER_ITEMS_SQL = (f"SELECT * EXCLUDE (quarantined), {RUN_TS_SQL} AS silver_ingest_ts, "
                          f"quarantined FROM ({sqlparts.silver_sql('order_items')})")
SILVER_PAYMENTS_SQL = (f"SELECT * EXCLUDE (quarantined), {RUN_TS_SQL} AS silver_ingest_ts, "
                       f"quarantined FROM ({sqlparts.silver_sql('payments')})")
SILVER_RETURNS_SQL = (f"SELECT * EXCLUDE (quarantined), {RUN_TS_SQL} AS silver_ingest_ts, "
                      f"quarantined FROM ({sqlparts.silver_sql('product_returns')})")
SILVER_INVENTORY_SQL = (f"SELECT * EXCLUDE (quarantined), {RUN_TS_SQL} AS silver_ingest_ts, "
                        f"quarantined FROM ({sqlparts.silver_sql('inventory')})")
SILVER_CUSTOMERS_SQL = f"""
SELECT *, CASE WHEN country IS NULL OR trim(country, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE country END AS country_clean,
       CASE WHEN segment IS NULL OR trim(segment, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE segment END AS segment_clean,
       {RUN_TS_SQL} AS silver_ingest_ts
FROM ({sqlparts.latest_sql('customers', 'customer_id', keep_null_keys=False)})
"""
CUSTOMERS_CURRENT_SQL = f"WITH {sqlparts.STAR_CTES} SELECT * FROM dim_customer"
CUSTOMER_HISTORY_REBUILD_SQL = f"""
SELECT customer_id, country_clean AS country, segment_clean AS segment,
       sha256(country_clean || '||' || segment_clean) AS attr_hash,
       {RUN_TS_SQL} AS effective_start_ts, CAST(NULL AS TIMESTAMPTZ) AS effective_end_ts,
       TRUE AS is_current, {RUN_TS_SQL} AS silver_ingest_ts
FROM ({SILVER_CUSTOMERS_SQL})
"""
CUSTOMER_HISTORY_CHANGES_SQL = """
WITH states AS (
  SELECT DISTINCT customer_id,
    CASE WHEN country IS NULL OR trim(country, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE country END AS country,
    CASE WHEN segment IS NULL OR trim(segment, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Unknown' ELSE segment END AS segment,
    modified_ts FROM customers),
hashed AS (SELECT *, sha256(country || '||' || segment) AS attr_hash FROM states),
marked AS (SELECT *, lag(attr_hash) OVER (PARTITION BY customer_id ORDER BY modified_ts) AS prev
           FROM hashed),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> attr_hash)
SELECT customer_id, country, segment, attr_hash, modified_ts AS effective_start_ts,
       lead(modified_ts) OVER (PARTITION BY customer_id ORDER BY modified_ts) AS effective_end_ts,
       lead(modified_ts) OVER (PARTITION BY customer_id ORDER BY modified_ts) IS NULL AS is_current
FROM starts
"""
CURRENT_VERSION_DUPLICATES_SQL = f"""
SELECT customer_id, count(*) AS current_rows FROM ({CUSTOMER_HISTORY_CHANGES_SQL})
WHERE is_current GROUP BY customer_id HAVING count(*) > 1"""
