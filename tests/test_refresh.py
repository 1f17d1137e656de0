"""Jobs that run more than once, or after new data landed, on copies of the smallest tables."""

import os
import shutil
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplake.operators import kpi, realtime, star
from shoplake.plans import (gold_jobs, measure_jobs, ml_jobs, monitoring_jobs, realtime_jobs, refresh_jobs, report_jobs,
                            silver_jobs)
from shoplake.plans.context import Run
from shoplake.sources.lake import Lake
from shoplake.streaming import alerts
from shoplake.streaming.ingest import read_events
from tests.compare import canonical_rows
from tests.conftest import data_root


@pytest.fixture
def folder(tmp_path):
    """A private copy of the smallest tables, which a test may add to."""
    path = tmp_path / "extracts"
    shutil.copytree(os.path.join(data_root(), "sf0.001"), path, copy_function=shutil.copyfile)
    os.chmod(path, 0o755)
    return str(path)


def replace(spark, folder, table, rows):
    """Land ``rows`` as the extract ``table`` in place of the old one."""
    new = os.path.join(tempfile.mkdtemp(dir=os.path.dirname(folder)), table)
    rows.coalesce(1).write.parquet(new)
    part = next(f for f in os.listdir(new) if f.startswith("part-"))
    os.replace(os.path.join(new, part), os.path.join(folder, f"{table}.parquet"))
    spark.catalog.refreshByPath(os.path.join(folder, f"{table}.parquet"))


def split(spark, folder, table, key):
    """Two halves of an extract, by a hash of its key, held in memory."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    part = F.pmod(F.xxhash64(key), F.lit(2))
    return [spark.createDataFrame(df.filter(part == n).collect(), df.schema) for n in (0, 1)]


def rows(df):
    return canonical_rows([tuple(r) for r in df.collect()])


def test_new_extracts_show_in_the_same_session(spark, folder):
    items = spark.read.parquet(f"{folder}/order_items.parquet")
    before = measure_jobs.sales_to_date(spark, folder).agg(F.sum("orders_mtd")).first()[0]
    kept = spark.createDataFrame(items.filter("order_id % 2 = 0").collect(), items.schema)
    replace(spark, folder, "order_items", kept)
    after = measure_jobs.sales_to_date(spark, folder).agg(F.sum("orders_mtd")).first()[0]
    assert 0 < after < before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_scheduled_runs_lose_nothing(spark, folder):
    first = refresh_jobs.medallion_refresh(spark, folder)
    lake = Lake.for_source(spark, folder)
    versions = silver_jobs.history.customer_history_changes(Run(spark, folder).extract("customers")).count()
    assert lake.read_current("silver", "customer_history").count() == versions
    single = {n: getattr(Run(spark, folder), n).count() for n in star.WAREHOUSE_TABLES if n != "dim_date"}
    rows = {r.table_name: r.row_count for r in first.filter("layer = 'gold'").collect()}
    assert {n: rows[n] for n in single} == single

    # the next extract holds only one state, dated after the default run time, of an existing customer
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    late = datetime(2027, 3, 1, tzinfo=timezone.utc)
    one = customers.orderBy("customer_id").limit(1).withColumns({"country": F.lit("Elsewhere"), "modified_ts": F.lit(late)})
    replace(spark, folder, "customers", spark.createDataFrame(one.collect(), customers.schema))
    refresh_jobs.medallion_refresh(spark, folder)
    history = lake.read_current("silver", "customer_history")
    assert history.count() == versions + 1
    assert lake.read_current("gold", "dim_customer").filter("country = 'Elsewhere'").count() == 1
    silver_jobs.silver_refresh(spark, folder)
    assert lake.read_current("silver", "customer_history").count() == versions + 1

    runs = lake.read("logs", "table_metrics").groupBy("run_id", "table_name").count()
    assert runs.filter("count > 1").count() == 0 and runs.select("run_id").distinct().count() == 2
    assert runs.filter("table_name = 'fact_sales'").count() == 2


def test_monitoring_runs_stay_apart(spark, folder):
    assert [monitoring_jobs.table_metrics_snapshot(spark, folder).count() for _ in range(2)] == [7, 7]
    durations = monitoring_jobs.run_durations(spark, folder).collect()
    assert len(durations) == len({r.run_id for r in durations}) == 3


def test_star_refresh_publishes_every_table(spark, folder):
    gold_jobs.star_schema_refresh(spark, folder)
    lake = Lake.for_source(spark, folder)
    for name, (schema, _) in star.WAREHOUSE_TABLES.items():
        got = lake.read_current("gold", name)
        assert set(c.split()[0] for c in schema.split(", ")) <= set(got.columns) and got.count() > 0


def test_money_keeps_its_type(spark, folder):
    columns = {gold_jobs.sales_monthly: "total_sales", measure_jobs.sales_to_date: "sales_ytd",
               measure_jobs.sales_year_over_year: "sales_prior_year", measure_jobs.sales_share_of_total: "sales",
               report_jobs.sales_weekly: "total_sales", report_jobs.geo_segment_mix: "sales",
               report_jobs.forecast_vs_actual: "actual", report_jobs.customer_lifetime_value: "total_sales"}
    got = {job.__name__: dict(job(spark, folder).dtypes)[c] for job, c in columns.items()}
    assert set(got.values()) == {"decimal(28,2)"}, got


def test_kpi_table_keeps_groups_of_the_coarser_fact(spark, folder):
    run = Run(spark, folder)
    sales = run.fact_sales.filter("date_key < 20260101")
    run.__dict__["fact_sales"] = sales
    run.__dict__["dim_date"] = Run(spark, folder).dim_date
    table = kpi.kpi_table(run.star, ["total_sales", "refund_amount"], ["year", "month", "channel"])
    assert table.filter("year = 2026 and total_sales is null and refund_amount > 0").count() > 0


def test_orders_and_lines_may_land_after_their_events(spark, folder):
    jobs = {realtime_jobs.rt_customer_activity: ("shop_orders", "order_id"),
            realtime_jobs.rt_top_sellers: ("order_items", "order_item_id")}
    for job, (table, key) in jobs.items():
        whole = spark.read.parquet(f"{folder}/{table}.parquet")
        whole = spark.createDataFrame(whole.collect(), whole.schema)
        replace(spark, folder, table, split(spark, folder, table, key)[0])
        early = rows(job(spark, folder))
        replace(spark, folder, table, whole)
        late = rows(job(spark, folder))
        assert early != late
        run, events = Run(spark, folder), read_events(spark, realtime_jobs.event_paths(spark, folder))
        seen = realtime.order_activity(events)
        want = (realtime.customer_activity(seen, run.clean("orders")) if table == "shop_orders"
                else realtime.top_sellers(realtime.seller_units(seen, run.clean("order_items"))))
        assert late == rows(want)


def test_cooldown_goes_on_from_the_stored_alerts(spark, folder):
    first, second = split(spark, folder, "event_feed", "msg_seq")
    replace(spark, folder, "event_feed", first)
    some = realtime_jobs.alert_inventory_cooldown(spark, folder).count()
    replace(spark, folder, "event_feed_later", second)
    got = realtime_jobs.alert_inventory_cooldown(spark, folder)
    low = realtime.alert_inventory_low(read_events(spark, realtime_jobs.event_paths(spark, folder)))
    assert 0 < some and rows(got) == rows(alerts.cooldown_chain(low))
    assert rows(realtime_jobs.alert_inventory_cooldown(spark, folder)) == rows(got)


def test_later_states_change_no_risk_feature(spark, folder):
    later = datetime(2030, 1, 1, tzinfo=timezone.utc)
    changes = {"customers": {"segment": "Changed", "country": "Changed"}, "inventory": {"category": "Changed"},
               "shop_orders": {"channel": "Changed"}, "order_items": {"quantity": 77}}
    now = Run(spark, folder)
    changed = {t: now.extract(t).unionByName(now.extract(t).withColumns(
        {"modified_ts": F.lit(later), **{c: F.lit(v).cast(now.extract(t).schema[c].dataType) for c, v in new.items()}}))
        for t, new in changes.items()}
    then = Run(spark, folder, sources=changed)
    assert rows(ml_jobs.payment_features(then)) == rows(ml_jobs.payment_features(now))
    returns = now.extract("product_returns")
    before = {r.order_item_id: r for r in ml_jobs.sale_features(now, returns).collect()}
    after = {r.order_item_id: r for r in ml_jobs.sale_features(then, returns).collect()}
    common = before.keys() & after.keys()
    assert common and all(before[k] == after[k] for k in common)
