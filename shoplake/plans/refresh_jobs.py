"""The scheduled end-to-end run: extracts to bronze, silver, gold and metrics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators import history, monitoring, silver, views
from shoplake.operators import star as star_ops
from shoplake.plans.context import Run
from shoplake.plans.ingest_jobs import BronzeLoader
from shoplake.plans.monitoring_jobs import new_run_id
from shoplake.plans.silver_jobs import SILVER_TABLES, issue_row, merge_history, write_silver
from shoplake.sources.extracts import EXTRACT_KEYS
from shoplake.sources.lake import Lake

PIPELINE_NAME = "shoplake_medallion"
SILVER_KEYS = {"inventory": "product_id", "orders": "order_id", "order_items": "order_item_id",
               "payments": "payment_id", "returns": "return_id", "customers": "customer_id"}
LINEAGE = ["bronze_ingest_ts", "bronze_run_id", "bronze_source"]


def medallion_refresh(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                      run_id: str | None = None, until: datetime | None = None) -> DataFrame:
    """One scheduled run, returning one row per written table with its row count.

    Extracts are loaded incrementally into bronze, up to ``until`` if given;
    customer states join the stored ones, so the history keeps versions that
    bronze no longer shows; the other silver tables are built from
    bronze (clean and quarantine, customer tables and history, issue log);
    the star schema and its views are published from silver; table metrics
    and run-log rows close the run. A failure is logged as FAILED and raised.
    """
    run0 = Run(spark, data_dir, run_ts)
    lake = Lake.for_source(spark, data_dir)
    run_id = run_id or new_run_id(lake, "medallion", run0.run_ts)

    def log(status: str, message: str | None = None) -> None:
        lake.append(monitoring.run_log_row(spark, run_id, PIPELINE_NAME, "medallion_refresh",
                                           datetime.now(timezone.utc), status, message),
                    "logs", "run_log")

    log("STARTED")
    try:
        loader = BronzeLoader(spark, data_dir, lake)
        loader.incremental_load(list(EXTRACT_KEYS), until, run0.run_ts, run_id)
        bronze = {t: lake.read_current("bronze", t).drop(*LINEAGE) for t in EXTRACT_KEYS}
        run = Run(spark, data_dir, run0.run_ts, sources=bronze)
        written: dict[tuple[str, str], DataFrame] = {}
        issues = None
        for table, attr, rule in SILVER_TABLES:
            stored = write_silver(run, lake, table, attr, rule, log=False)
            written[("silver", table)] = stored
            row = issue_row(stored, table, rule, run)
            issues = row if issues is None else issues.unionByName(row)
        lake.append(issues, "logs", "dq_issue_log")
        written[("silver", "customers")] = lake.overwrite(run.silver_customers, "silver", "customers")
        captured = run0.extract("customers")
        hist = merge_history(lake, captured if until is None else captured.filter(F.col("modified_ts") <= ts_lit(until)))
        written[("silver", "customer_history")] = hist
        current = lake.overwrite(history.customers_current(hist), "silver", "customers_current")
        written[("silver", "customers_current")] = current
        clean = {t: silver.clean_rows(written[("silver", t)]) for t, _, _ in SILVER_TABLES}
        published = {
            "dim_product": star_ops.dim_product(clean["inventory"]),
            "dim_customer": star_ops.dim_customer(current),
            "fact_sales": star_ops.fact_sales(clean["orders"], clean["order_items"]),
            "fact_payments": star_ops.fact_payments(clean["payments"]),
            "fact_returns": star_ops.fact_returns(clean["returns"], clean["order_items"]),
        }
        for name, df in published.items():
            schema, required = star_ops.WAREHOUSE_TABLES[name]
            month_key = "date_key" if name.startswith("fact_") else None
            written[("gold", name)] = lake.publish(df, "gold", name, schema, required, month_key)
        facts = {n: written[("gold", n)] for n in published}
        calendar = lake.overwrite(star_ops.dim_date(facts["fact_sales"], run0.today), "gold", "dim_date")
        written[("gold", "dim_date")] = calendar
        star = star_ops.Star(calendar, facts["dim_product"], facts["dim_customer"],
                             facts["fact_sales"], facts["fact_payments"], facts["fact_returns"])
        for name, fn in (("sales_daily", views.sales_daily), ("sales_monthly", views.sales_monthly),
                         ("sales_by_channel", views.sales_by_channel),
                         ("customer_performance", views.customer_performance),
                         ("returns_summary", views.returns_summary)):
            written[("gold", name)] = lake.overwrite(fn(star), "gold", name)
        measured = {t: (lake.read_current("bronze", t), key, "modified_ts") for t, key in EXTRACT_KEYS.items()}
        measured |= {f"silver_{t}": (written[("silver", t)], SILVER_KEYS[t], "modified_ts") for t in SILVER_KEYS}
        measured |= {"customers_current": (current, "customer_id", "effective_start_ts"),
                     "customer_history": (hist, ["customer_id", "effective_start_ts"], "effective_start_ts"),
                     "fact_sales": (facts["fact_sales"], "order_item_id", "order_ts")}
        metrics = None
        for table, (df, key, time) in measured.items():
            row = monitoring.table_metrics(df, table, key, time, run_id, run0.run_ts)
            metrics = row if metrics is None else metrics.unionByName(row)
        lake.append(metrics, "logs", "table_metrics")
        summary = None
        for (layer, name), df in written.items():
            row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            summary = row if summary is None else summary.unionByName(row)
        result = lake.overwrite(summary, "logs", "medallion_last_run")
    except Exception as exc:
        log("FAILED", str(exc))
        raise
    log("COMPLETED")
    return result
