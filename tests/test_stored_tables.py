"""Tables that grow load by load, and analyses of them, on small copies of the tables and rows made up for the tests."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shoplake.operators import baskets, incremental, realtime, star
from shoplake.plans import gold_jobs, incremental_jobs, ingest_jobs, monitoring_jobs, realtime_jobs, refresh_jobs, silver_jobs
from shoplake.plans.context import Run
from shoplake.sources.lake import Lake
from tests.rows import frame, ts
from tests.test_refresh import folder, replace, rows, split


def test_partial_extracts_lose_no_published_rows(spark, folder):
    refresh_jobs.medallion_refresh(spark, folder)
    lake = Lake.for_source(spark, folder)
    before = {n: lake.read_current("gold", n).count() for n in star.WAREHOUSE_TABLES}
    for table in ("customers", "inventory", "shop_orders", "order_items", "payments", "product_returns"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        replace(spark, folder, table, spark.createDataFrame(df.filter(f"{df.columns[0]} IS NOT NULL").limit(1).collect(), df.schema))
    for job in (silver_jobs.silver_refresh, silver_jobs.customers_current, gold_jobs.star_schema_refresh, gold_jobs.dim_customer,
                gold_jobs.fact_sales):
        job(spark, folder)
    assert {n: lake.read_current("gold", n).count() for n in star.WAREHOUSE_TABLES} == before
    assert lake.read_current("silver", "customers_current").count() == before["dim_customer"]


def test_duplicate_current_versions_are_found_in_the_stored_history(spark, folder):
    assert silver_jobs.current_version_duplicates(spark, folder).count() == 0
    lake = Lake.for_source(spark, folder)
    stored = lake.read_current("silver", "customer_history")
    twice = stored.filter("is_current").orderBy("customer_id").limit(2)
    lake.overwrite(stored.unionByName(twice), "silver", "customer_history")
    assert silver_jobs.current_version_duplicates(spark, folder).count() == 2
    lake.overwrite(stored.unionByName(twice), "silver", "customer_history")
    check = {r.table_name: r for r in monitoring_jobs.lakehouse_health_check(spark, folder, refresh=False).collect()}
    assert len(check) == 10 and check["silver_customers_scd2"].current_duplicates == 2
    assert check["silver_orders_clean"].notes == "skipped" and check["silver_orders_clean"].row_count is None
    check = {r.table_name: r for r in monitoring_jobs.lakehouse_health_check(spark, folder).collect()}
    run = Run(spark, folder)
    assert check["gold_fact_sales_staging"].row_count == run.fact_sales.count()
    assert check["silver_payments_clean"].row_count == run.clean("payments").count()
    assert {r.duplicate_key_count for r in check.values()} == {0} and check["silver_customers_scd2"].current_duplicates == 0


@pytest.fixture
def months(spark, folder):
    """The folder with the rows of four months only, so that few loads are needed."""
    for table in ("shop_orders", "order_items", "payments", "product_returns"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        some = df.filter("modified_ts >= '2025-03-01' AND modified_ts < '2025-05-20' OR modified_ts >= '2025-06-10' AND modified_ts < '2025-07-01'")
        if table == "shop_orders":  # orders that turn bad, or good, after their lines have come
            turned = some.filter("order_id % 5 = 0 AND modified_ts < '2025-04-01'").withColumns(
                {"modified_ts": F.col("modified_ts") + F.expr("INTERVAL 60 DAYS"),
                 "customer_id": F.when(F.col("order_id") % 2 == 0, F.col("customer_id"))})
            some = some.unionByName(turned)
        replace(spark, folder, table, spark.createDataFrame(some.collect(), df.schema))
    return folder


def test_monthly_loads_keep_the_facts_current(spark, months):
    cut = date(2025, 4, 1)
    incremental_jobs.incremental_star_refresh(spark, months, until=cut)  # stopped after two loads
    lake = Lake.for_source(spark, months)
    loads = incremental_jobs.MonthlyLoads(spark, months)
    # a load that was stopped before its report is repeated
    loads.load(date(2025, 5, 1), {r.fact_name: (r.row_count, r.amount_sum) for r in loads.report()[cut].collect()})
    os.rename(lake.path("monthly/report", "2025-05-01"), str(months) + "-stopped")
    report = incremental_jobs.incremental_star_refresh(spark, months)
    got = {(r.load_month, r.fact_name): r for r in report.collect()}
    assert len(got) == 12 and sum(r.rows_removed for r in got.values()) > 0 and sum(r.rows_changed for r in got.values()) > 0

    before = {f: {} for f in incremental_jobs.FACTS}
    loads = incremental_jobs.MonthlyLoads(spark, months)
    for month in loads.months():
        end = incremental_jobs.next_month(month)
        so_far = {t: loads.run.extract(t).filter(F.col("modified_ts") < F.lit(datetime(end.year, end.month, 1, tzinfo=timezone.utc)))
                  for t, _ in incremental_jobs.SILVER.values()}
        whole = Run(spark, months, sources=so_far)
        for fact, (key, amount) in incremental_jobs.FACTS.items():
            now = {r[key]: r for r in getattr(whole, fact).collect()}
            r, old = got[month, fact], before[fact]
            assert (r.rows_added, r.rows_removed, r.rows_changed, r.row_count, r.amount_sum) == (
                len(now.keys() - old.keys()), len(old.keys() - now.keys()),
                sum(now[k] != old[k] for k in now.keys() & old.keys()), len(now), sum(x[amount] or 0 for x in now.values()))
            before[fact] = now
    for fact in incremental_jobs.FACTS:
        stored = loads.current(fact)
        assert rows(stored) == rows(getattr(whole, fact).select(*stored.columns))
    assert rows(incremental_jobs.incremental_star_refresh(spark, months)) == rows(report)


def test_a_load_shuffles_its_own_rows_but_not_the_stored_ones(spark, tmp_path):
    lake, n = Lake(spark, str(tmp_path)), 5
    stored = spark.range(1000).selectExpr("id", "id * 2 AS amount", "'2025-01' AS load")
    table = lake.bucketed("monthly_logs", "t", stored.schema, "id", n)
    stored.repartition(n, "id").write.insertInto(table)
    spark.range(3).selectExpr("id", "-id AS amount", "'2025-02' AS load").repartition(n, "id").write.insertInto(table)
    keys = incremental.dealt_keys(spark.range(0, 2000, 2).union(spark.createDataFrame([(None,)], "id long")), "id", n)
    got = incremental.current_rows(spark.table(table), "id", keys)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1  # the keys
    assert "SelectedBucketsCount: 5 out of 5" in plan
    assert {r.id: r.amount for r in got.collect()} == {i: i * 2 if i != 2 else -2 for i in range(0, 1000, 2)}
    assert len(files_of(spark.table(table))) == n + len({r[0] for r in spark.range(3).select(F.expr(f"pmod(hash(id), {n})")).collect()})


def test_logs_are_found_by_a_session_that_does_not_know_them(spark, months):
    first = date(2025, 3, 1)
    incremental_jobs.incremental_star_refresh(spark, months, until=first)
    loads = incremental_jobs.MonthlyLoads(spark, months)
    before = rows(loads.current("fact_sales"))
    for table in loads.tables.values():
        spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
    assert before and rows(incremental_jobs.MonthlyLoads(spark, months).current("fact_sales")) == before


def test_pairs_of_a_huge_order(spark):
    n = 3000
    huge = spark.range(n).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    items = huge.unionByName(spark.createDataFrame([(2, 5), (2, 7), (2, 9), (3, 7), (3, 5), (4, 1)], "order_id long, product_id long"))
    pairs = baskets.product_pairs(items)
    assert pairs.agg(F.sum("orders_together"), F.count("*")).first()[:] == (n * (n - 1) // 2 + 3 + 1, n * (n - 1) // 2)
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(items, block=7).filter("product_a < 10 AND product_b < 10").collect()}
    r = got[5, 7]
    assert len(got) == 45 and (r.orders_together, r.orders_a, r.orders_b, r.support, r.lift) == (3, 3, 3, 0.75, 3 * 4 / 9)


def test_channel_spikes_go_on_after_a_stop_and_count_late_events(spark, folder):
    job = lambda **kw: realtime_jobs.alert_order_spike_by_channel(spark, folder, threshold=20, **kw)
    whole = spark.read.parquet(f"{folder}/peak_feed.parquet")
    whole = spark.createDataFrame(whole.collect(), whole.schema)
    first, second = split(spark, folder, "peak_feed", "msg_seq")  # so that half of every minute comes late
    replace(spark, folder, "peak_feed", first)
    early = rows(job())
    replace(spark, folder, "peak_feed_later", second)
    got = job()
    events = realtime.minute_orders(realtime_jobs.parse_events(whole))
    want = realtime.channel_spikes(events, events, 5, 20)
    assert 0 < len(early) < got.count() and rows(got) == rows(want.select(*got.columns))
    assert rows(job()) == rows(got)


def test_channel_spikes_by_hand(spark):
    at = datetime(2026, 1, 1, 12, 0, tzinfo=timezone.utc)
    made = [(at + timedelta(minutes=m), c, k, n) for m, c, k, n in
            [(0, "Web", "US", 2), (4, "Web", "UK", 2), (4, "Web", None, 3), (5, "Web", "US", 1), (2, None, None, 7), (9, "web", "US", 6)]]
    minutes = spark.createDataFrame(made, "minute timestamp, channel string, country string, orders long")
    got = {((r.window_start.astimezone(timezone.utc) - at) / timedelta(minutes=1), r.channel): (r.orders, r.all_orders, r.top_country)
           for r in realtime.channel_spikes(minutes, minutes, 5, 7).collect()}
    assert got == {(0, "Web"): (7, 14, "UK")} | {(m, None): (7, {-2: 9, -1: 9, 0: 14, 1: 13, 2: 13}[m], None) for m in range(-2, 3)}


def files_of(df):
    return set(df.inputFiles())


def test_a_load_rewrites_only_the_key_blocks_it_touches(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), block_keys=100)
    loader = ingest_jobs.BronzeLoader(spark, str(tmp_path), lake)

    def load(*orders):
        frame(spark, "shop_orders", [dict(order_id=k, modified_ts=ts(day), channel=c) for k, day, c in orders]).write.parquet(
            str(tmp_path / "shop_orders.parquet"), mode="overwrite")
        loader.incremental_load(["shop_orders"], ts(31), ts(31), f"run-{orders[0][1]}")
        return lake.read_current("bronze", "shop_orders")

    first = load(*[(k, 1, "Web") for k in range(0, 1000, 10)], (None, 1, "Web"))
    before = files_of(first)
    second = load((500, 2, "Store"), (1005, 2, "Web"), (None, 1, "Web"))
    kept = files_of(second) & before
    assert len(before) == 11 and len(kept) == 10 and len(files_of(second)) == 12
    got = {r.order_id: r.channel for r in second.collect()}
    assert len(got) == second.count() == 102 and got[500] == "Store" and got[510] == got[1005] == "Web"

    # a repeated load changes nothing, and another way to deal keys rewrites the table
    assert load((500, 2, "Store")).count() == 102
    other = ingest_jobs.BronzeLoader(spark, str(tmp_path), Lake(spark, lake.root, block_keys=1000))
    frame(spark, "shop_orders", [dict(order_id=510, modified_ts=ts(3), channel=None)]).write.parquet(
        str(tmp_path / "shop_orders.parquet"), mode="overwrite")
    other.incremental_load(["shop_orders"], ts(31), ts(31), "run-3")
    third = other.lake.read_current("bronze", "shop_orders")
    assert third.count() == 102 and not files_of(third) & files_of(second)
    assert third.filter("order_id = 510 AND channel IS NULL").count() == 1 and third.columns == first.columns


def test_a_load_of_keys_all_over_the_table_writes_only_its_own_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), block_keys=100)
    loader = ingest_jobs.BronzeLoader(spark, str(tmp_path), lake)

    def load(*orders):
        frame(spark, "shop_orders", [dict(order_id=k, modified_ts=ts(day), channel=c) for k, day, c in orders]).write.parquet(
            str(tmp_path / "shop_orders.parquet"), mode="overwrite")
        loader.incremental_load(["shop_orders"], ts(31), ts(31), f"run-{orders[0][1]}")
        return lake.read_current("bronze", "shop_orders")

    before = files_of(load(*[(k, 1, "Web") for k in range(0, 1000, 10)], (None, 1, "Web")))
    second = load(*[(k, 2, None) for k in range(0, 1000, 100)], (1005, 2, "Store"), (None, 2, "Web"), (None, 2, "Web"))
    added = files_of(second) - before
    assert before < files_of(second) and spark.read.parquet(*added).count() == 12
    third = load((500, 3, "Store"), (None, 3, None))
    got = {r.order_id: r.channel for r in third.filter("order_id IS NOT NULL").collect()}
    assert before < files_of(third) and len(got) == 101 and third.count() == 104
    assert (got[0], got[10], got[500], got[1005]) == (None, "Web", "Store", "Store")
    # a load that is applied again, as after a stop, changes nothing
    again = spark.read.parquet(str(tmp_path / "shop_orders.parquet"))
    loader._land("shop_orders", again, [5, -1], ts(31), "run-4", False)
    assert lake.read_current("bronze", "shop_orders").count() == 104


def test_blocks_take_new_columns_and_changed_types(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), block_keys=10)
    lake.replace_blocks(spark.range(30).selectExpr("id", "int(id) AS n"), "bronze", "t", "id")
    before = files_of(lake.read_current("bronze", "t"))
    lake.update_blocks("bronze", "t", "id", [1], lambda old: old.withColumn("extra", F.lit("x")))
    got = lake.read_current("bronze", "t")
    assert got.filter("extra = 'x'").count() == 10 and got.filter("extra IS NULL").count() == 20
    assert len(files_of(got) & before) == 2
    lake.update_blocks("bronze", "t", "id", [2], lambda old: old.withColumn("n", F.col("n").cast("string")))
    got = lake.read_current("bronze", "t")
    assert dict(got.dtypes) == {"id": "bigint", "n": "string", "extra": "string"} and got.count() == 30
    assert {int(r.n) for r in got.collect()} == set(range(30))
