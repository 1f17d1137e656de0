"""Monitoring jobs: table metrics with run log, trends, reconciliation, counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import history, monitoring, silver
from shoplake.operators.dedup import latest_per_key, tag_quarantine
from shoplake.plans import gold_jobs, silver_jobs, sqlparts
from shoplake.plans.context import Run
from shoplake.sources.extracts import EVENT_FEED, EXTRACT_KEYS, table_path
from shoplake.sources.lake import Lake

PIPELINE = "shoplake_monitoring"
METRIC_TABLES = dict(EXTRACT_KEYS, **{EVENT_FEED: "msg_seq"})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def new_run_id(lake: Lake, kind: str, run_ts: datetime) -> str:
    """An id that no run in the log has: kind and run time, and a number from the second run on."""
    name = f"{kind}-{run_ts.strftime('%Y%m%dT%H%M%SZ')}"
    if not _exists(lake.spark, lake.path("logs", "run_log")):
        return name
    ids = lake.read("logs", "run_log").select("run_id").distinct()
    earlier = ids.filter((F.col("run_id") == name) | F.col("run_id").startswith(f"{name}-")).count()
    return f"{name}-{earlier + 1}" if earlier else name


def table_metrics_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           run_ts: datetime | str | None = None) -> DataFrame:
    """Health metrics of the six extracts and the event feed for one run.

    Appends the metrics to the metrics log and writes STARTED and COMPLETED
    rows to the run log; on error it logs FAILED and re-raises.
    """
    run = Run(spark, data_dir, run_ts)
    lake = Lake.for_source(spark, data_dir)
    run_id = run_id or new_run_id(lake, "monitoring", run.run_ts)
    lake.append(monitoring.run_log_row(spark, run_id, PIPELINE, "table_metrics",
                                       datetime.now(timezone.utc), "STARTED"), "logs", "run_log")
    try:
        rows = None
        for table, key in METRIC_TABLES.items():
            ts_col = "received_ts" if table == EVENT_FEED else "modified_ts"
            df = run.extract(table) if _exists(spark, table_path(data_dir, table)) else None
            row = monitoring.table_metrics(df, table, key, ts_col, run_id, run.run_ts, spark)
            rows = row if rows is None else rows.unionByName(row)
        stored = lake.append(rows, "logs", "table_metrics")
        result = stored.filter(F.col("run_id") == run_id)
    except Exception as exc:
        lake.append(monitoring.run_log_row(spark, run_id, PIPELINE, "table_metrics",
                                           datetime.now(timezone.utc), "FAILED", str(exc)),
                    "logs", "run_log")
        raise
    lake.append(monitoring.run_log_row(spark, run_id, PIPELINE, "table_metrics",
                                       datetime.now(timezone.utc), "COMPLETED"), "logs", "run_log")
    return result


# Stored tables of a refresh: name -> layer, table, clean rows only, key, time column
STORED_TABLES = {
    "silver_products_clean": ("silver", "inventory", True, "product_id", "silver_ingest_ts"),
    "silver_orders_clean": ("silver", "orders", True, "order_id", "order_ts"),
    "silver_order_items_clean": ("silver", "order_items", True, "order_item_id", "silver_ingest_ts"),
    "silver_payments_clean": ("silver", "payments", True, "payment_id", "payment_ts"),
    "silver_returns_clean": ("silver", "returns", True, "return_id", "return_ts"),
    "silver_customers_current": ("silver", "customers_current", False, "customer_id", None),
    "silver_customers_scd2": ("silver", "customer_history", False, ["customer_id", "effective_start_ts"], "effective_start_ts"),
    "gold_fact_sales_staging": ("gold", "fact_sales", False, "order_item_id", "order_ts"),
    "gold_fact_payments_staging": ("gold", "fact_payments", False, "payment_id", None),
    "gold_fact_returns_staging": ("gold", "fact_returns", False, "return_id", None),
}


def lakehouse_health_check(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                           refresh: bool = True) -> DataFrame:
    """Metrics of the ten stored silver and gold tables, with customers that have several current versions.

    The tables are refreshed first unless ``refresh`` is off. A missing one is
    noted as skipped, with null metrics. Rows join the metrics log, and the run
    log gets a STARTED and a COMPLETED (or FAILED) row.
    """
    run = Run(spark, data_dir, run_ts)
    lake = Lake.for_source(spark, data_dir)
    if refresh:
        silver_jobs.silver_refresh(spark, data_dir, run.run_ts)
        for job in (gold_jobs.fact_sales, gold_jobs.fact_payments, gold_jobs.fact_returns):
            job(spark, data_dir)
    run_id = new_run_id(lake, "health", run.run_ts)

    def log(status: str, message: str | None = None) -> None:
        lake.append(monitoring.run_log_row(spark, run_id, PIPELINE, "health_check", datetime.now(timezone.utc), status, message),
                    "logs", "run_log")

    log("STARTED")
    try:
        rows = None
        for name, (layer, table, clean, key, ts) in STORED_TABLES.items():
            df = lake.read_current(layer, table) if lake.has_current(layer, table) else None
            row = monitoring.table_metrics(silver.clean_rows(df) if clean and df is not None else df, name, key, ts, run_id, run.run_ts, spark)
            rows = row if rows is None else rows.unionByName(row)
        metrics = lake.append(rows, "logs", "table_metrics").filter(F.col("run_id") == run_id)
        if lake.has_current("silver", "customer_history"):
            several = history.current_version_duplicates(lake.read_current("silver", "customer_history")).count()
        else:
            several = None
    except Exception as exc:
        log("FAILED", str(exc))
        raise
    log("COMPLETED")
    duplicates = F.when(F.col("table_name") == "silver_customers_scd2", F.lit(several).cast("long"))
    return metrics.select("table_name", "run_ts", "row_count", "distinct_key_count", "duplicate_key_count", "null_key_count",
                          "min_ts", "max_ts", duplicates.alias("current_duplicates"), "notes")


def run_durations(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Runs the metrics job, then reports start, end, duration and final
    status per run and stage from the accumulated run log."""
    lake = Lake.for_source(spark, data_dir)
    table_metrics_snapshot(spark, data_dir, run_id or new_run_id(lake, "timed", Run(spark, data_dir).run_ts))
    return monitoring.run_durations(Lake.for_source(spark, data_dir).read("logs", "run_log"))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the row counts of the six extracts (repeats included)."""
    run = Run(spark, data_dir)
    names = {"customers": "customers_rows", "inventory": "inventory_rows",
             "shop_orders": "orders_rows", "order_items": "order_items_rows",
             "payments": "payments_rows", "product_returns": "returns_rows"}
    out = None
    for table, col in names.items():
        one = run.extract(table).agg(F.count(F.lit(1)).alias(col)).withColumn("_one", F.lit(1))
        out = one if out is None else out.join(one, "_one")
    return out.select(*names.values())


def row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible rows per table at each month-end run, and the change."""
    run = Run(spark, data_dir)
    return monitoring.row_count_trend({t: run.extract(t) for t in EXTRACT_KEYS})


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest row per table at each month-end run, and whether it moved."""
    run = Run(spark, data_dir)
    return monitoring.table_freshness({t: run.extract(t) for t in EXTRACT_KEYS})


SILVER_SOURCES = {
    "inventory": ("inventory", silver.inventory_rules),
    "orders": ("shop_orders", silver.order_rules),
    "order_items": ("order_items", silver.order_item_rules),
    "payments": ("payments", silver.payment_rules),
    "returns": ("product_returns", silver.return_rules),
}


def dq_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per table across month-end silver runs."""
    run = Run(spark, data_dir)
    tables = {}
    for name, (extract, rules) in SILVER_SOURCES.items():
        df = run.extract(extract)
        tables[name] = (df, EXTRACT_KEYS[extract], rules(df))
    return monitoring.issue_trend(tables)


RECONCILED = {"shop_orders": ("orders", silver.order_rules, "total_amount"),
              "order_items": ("order_items", silver.order_item_rules, "line_total"),
              "payments": ("payments", silver.payment_rules, "amount"),
              "product_returns": ("returns", silver.return_rules, "refund_amount")}


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and amounts of bronze against silver clean and quarantine.

    Silver is bronze's latest states tagged by the quality rules, so each
    extract is deduplicated once and the three layers are counted from it in
    a single aggregate pass.
    """
    run = Run(spark, data_dir)
    out = None
    for extract, (_, rules, amount) in RECONCILED.items():
        key = EXTRACT_KEYS[extract]
        bronze = latest_per_key(run.extract(extract), key)
        part = monitoring.layer_counts_tagged(tag_quarantine(bronze, rules(bronze)), extract,
                                              key, amount)
        out = part if out is None else out.unionByName(part)
    return out


# -- reference SQL ---------------------------------------------------------------
_RUNS = ("(SELECT CAST(last_day(m) AS DATE) AS run_date FROM range(DATE '2025-01-01', DATE '2027-01-01', "
         "INTERVAL 1 MONTH) t(m))")


def _bucketed(table: str) -> str:
    return (f"(SELECT *, greatest(CAST(last_day({sqlparts.utc_date('modified_ts')}) AS DATE), DATE '2025-01-31') "
            f"AS bucket FROM {table})")


ROW_COUNT_TREND_SQL = "\nUNION ALL ".join(
    f"""SELECT r.run_date, '{t}' AS table_name, count(x.bucket) AS row_count,
  count(x.bucket) - lag(count(x.bucket)) OVER (ORDER BY r.run_date) AS change
FROM {_RUNS} r LEFT JOIN {_bucketed(t)} x ON x.bucket <= r.run_date GROUP BY r.run_date
QUALIFY count(x.bucket) > 0""" for t in EXTRACT_KEYS)

ROW_COUNT_TREND_SQL = f"SELECT run_date, table_name, row_count, CASE WHEN prev_rows = 0 THEN NULL ELSE change END AS change FROM (SELECT *, row_count - change AS prev_rows FROM ({ROW_COUNT_TREND_SQL}))"

TABLE_FRESHNESS_SQL = "\nUNION ALL ".join(
    f"""SELECT run_date, '{t}' AS table_name, max_ts,
  (epoch_us(CAST(run_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) - epoch_us(timezone('UTC', max_ts))) / 3.6e9 AS age_hours,
  max_ts > lag(max_ts) OVER (ORDER BY run_date) AS moved
FROM (SELECT r.run_date, max(x.modified_ts) AS max_ts FROM {_RUNS} r
      JOIN {_bucketed(t)} x ON x.bucket <= r.run_date GROUP BY r.run_date)""" for t in EXTRACT_KEYS)

SOURCE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM customers) AS customers_rows, (SELECT count(*) FROM inventory) AS inventory_rows,
       (SELECT count(*) FROM shop_orders) AS orders_rows, (SELECT count(*) FROM order_items) AS order_items_rows,
       (SELECT count(*) FROM payments) AS payments_rows, (SELECT count(*) FROM product_returns) AS returns_rows"""


def _issue_sql(name: str, extract: str) -> str:
    key = sqlparts.KEYS[extract]
    cols = sqlparts.columns(extract)
    order = ", ".join(["modified_ts DESC"] + [f"{c} DESC NULLS LAST" for c in cols if c != "modified_ts"])
    return f"""SELECT r.run_date, '{name}' AS table_name,
  (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
      FROM {extract} WHERE {key} IS NOT NULL AND modified_ts <= timezone('UTC', CAST(r.run_date AS TIMESTAMP)) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) WHERE rn = 1) s
   WHERE COALESCE({sqlparts.RULES[extract]}, TRUE))
  + (SELECT count(*) FROM (SELECT DISTINCT * FROM {extract} WHERE {key} IS NULL
      AND modified_ts <= timezone('UTC', CAST(r.run_date AS TIMESTAMP)) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)) AS issue_count
FROM {_RUNS} r"""


DQ_ISSUE_TREND_SQL = ("SELECT * FROM (" + "\nUNION ALL ".join(
    _issue_sql(n, e) for n, (e, _) in SILVER_SOURCES.items()) + ") WHERE issue_count > 0")


def _layer_sql(extract: str, amount: str) -> str:
    key = sqlparts.KEYS[extract]
    silver_rows = sqlparts.silver_sql(extract)
    return f"""SELECT '{extract}' AS table_name, 'bronze' AS layer, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys, CAST(sum({amount}) AS DECIMAL(38,2)) AS amount_sum FROM ({sqlparts.latest_sql(extract, key)})
UNION ALL SELECT '{extract}', 'silver_clean', count(*), count(DISTINCT {key}), CAST(sum({amount}) AS DECIMAL(38,2)) FROM ({silver_rows}) WHERE NOT quarantined
UNION ALL SELECT '{extract}', 'silver_quarantine', count(*), count(DISTINCT {key}), CAST(sum({amount}) AS DECIMAL(38,2)) FROM ({silver_rows}) WHERE quarantined"""


LAYER_RECONCILIATION_SQL = "\nUNION ALL ".join(_layer_sql(e, a) for e, (_, _, a) in RECONCILED.items())

TABLE_METRICS_SNAPSHOT_SQL = "\nUNION ALL ".join(
    f"""SELECT 'monitoring-20270101T000000Z' AS run_id, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS run_ts,
  '{t}' AS table_name, count(*) AS row_count,
  count(DISTINCT {k}) + (CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END) AS distinct_key_count,
  count(*) - count(DISTINCT {k}) - (CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END) AS duplicate_key_count,
  count(*) FILTER (WHERE {k} IS NULL) AS null_key_count,
  min({'received_ts' if t == EVENT_FEED else 'modified_ts'}) AS min_ts, max({'received_ts' if t == EVENT_FEED else 'modified_ts'}) AS max_ts,
  CAST(NULL AS VARCHAR) AS notes FROM {t}""" for t, k in METRIC_TABLES.items())
