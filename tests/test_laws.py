"""Laws the jobs promise: stream equals batch, repeatable sampling, bounded
estimates, incremental equals full, reruns change nothing."""

import math
import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoplake.plans import derive_jobs, ingest_jobs, measure_jobs, sqlparts
from shoplake.plans.context import Run
from shoplake.plans.ingest_jobs import BronzeLoader
from shoplake.sources.events import parse_events
from shoplake.sources.lake import Lake
from shoplake.streaming.ingest import (EventPaths, feed_stream, read_bad_messages,
                                       read_events, start_event_ingest)
from tests.compare import canonical_rows


def _split_feed(sf_dir: str, parts: int) -> str:
    """Copy the feed into several files in arrival order, as a broker would deliver it."""
    folder = tempfile.mkdtemp(prefix="feed-")
    table = pq.read_table(os.path.join(sf_dir, "event_feed.parquet")).sort_by("msg_seq")
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"event_feed-{i:03d}.parquet"))
    return folder


def _rows(df):
    return canonical_rows([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def streamed(spark, sf_dir):
    """Ingest the feed in five micro-batches, stopping and restarting after two."""
    feed_dir = _split_feed(sf_dir, 5)
    paths = EventPaths(tempfile.mkdtemp(prefix="events-"))
    first = feed_stream(spark, feed_dir, max_files_per_trigger=1)
    queries = start_event_ingest(first, paths, available_now=False, processing_time="100 milliseconds")
    for q in queries:
        while q.lastProgress is None or q.recentProgress and sum(
                p["numInputRows"] for p in q.recentProgress) < 2:
            q.awaitTermination(0.2)
            if sum(p["numInputRows"] for p in q.recentProgress) >= 2:
                break
        q.stop()
    for q in start_event_ingest(feed_stream(spark, feed_dir, max_files_per_trigger=1), paths):
        q.awaitTermination()
    return paths


def test_stream_ingest_lands_every_message_exactly_once(spark, sf_dir, streamed):
    parsed = parse_events(Run(spark, sf_dir).extract("event_feed"))
    good = parsed.filter(~F.col("malformed")).drop("malformed")
    assert _rows(read_events(spark, streamed)) == _rows(good)
    bad = read_bad_messages(spark, streamed)
    assert bad.count() == parsed.filter("malformed").count() > 0


def test_sample_is_repeatable_nested_and_near_its_rate(spark, sf_dir):
    n = Run(spark, sf_dir).clean("orders").count()
    ten = {r.order_id for r in derive_jobs.sample_orders(spark, sf_dir, 10).collect()}
    again = {r.order_id for r in derive_jobs.sample_orders(spark, sf_dir, 10).collect()}
    thirty = {r.order_id for r in derive_jobs.sample_orders(spark, sf_dir, 30).collect()}
    assert ten == again and ten <= thirty
    assert abs(len(ten) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert derive_jobs.sample_orders(spark, sf_dir, 0).count() == 0
    assert derive_jobs.sample_orders(spark, sf_dir, 100).count() == n


def test_approximate_buyers_within_bound(spark, sf_dir):
    run = Run(spark, sf_dir)
    exact = {r.date_key: r.n for r in run.fact_sales.groupBy("date_key")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in measure_jobs.approx_daily_buyers(spark, sf_dir).collect():
        key = r.full_date.year * 10000 + r.full_date.month * 100 + r.full_date.day
        assert abs(r.buyers - exact[key]) <= 0.03 * exact[key] + 1


def test_incremental_loads_equal_full_load_and_reruns_change_nothing(spark, sf_dir, duck):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    loader = BronzeLoader(spark, sf_dir, lake)
    cuts = [datetime(2025, m, 1, tzinfo=timezone.utc) for m in (4, 11)] + [
        datetime(2026, 8, 1, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)]
    for cut in cuts:
        loader.incremental_load(["shop_orders", "payments"], cut, cut, "r")
    assert loader.incremental_load(["shop_orders", "payments"], cuts[-1], cuts[-1], "r2") == {
        "shop_orders": "skipped", "payments": "skipped"}
    for table, key in (("shop_orders", "order_id"), ("payments", "payment_id")):
        got = lake.read_current("bronze", table).select(*sqlparts.columns(table))
        assert _rows(got) == canonical_rows(duck.sql(sqlparts.latest_sql(table, key)).fetchall())
    marks = {r.table_name: r.updated_at for r in loader.watermarks().collect()}
    assert marks["shop_orders"] is not None and marks["customers"] is None


def test_full_load_replaces_contents_even_when_empty(spark, sf_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    empty_dir = tempfile.mkdtemp(prefix="empty-")
    spark.read.parquet(os.path.join(sf_dir, "shop_orders.parquet")).limit(0).write.parquet(
        os.path.join(empty_dir, "shop_orders.parquet"))
    BronzeLoader(spark, sf_dir, lake).full_load(["shop_orders"], datetime(2027, 1, 1, tzinfo=timezone.utc), "a")
    assert lake.read_current("bronze", "shop_orders").count() > 0
    loader = BronzeLoader(spark, empty_dir, lake)
    assert loader.incremental_load(["shop_orders"], datetime(2030, 1, 1, tzinfo=timezone.utc),
                                   datetime(2030, 1, 1, tzinfo=timezone.utc), "b") == {"shop_orders": "skipped"}
    loader.full_load(["shop_orders"], datetime(2027, 1, 2, tzinfo=timezone.utc), "c")
    assert lake.read_current("bronze", "shop_orders").count() == 0
    mark = loader.stored_marks()["shop_orders"][0]
    assert mark == datetime(1900, 1, 1, tzinfo=timezone.utc)


def test_evolving_upsert_applied_twice_changes_nothing(spark, sf_dir):
    once = ingest_jobs.bronze_upsert_evolving_schema(spark, sf_dir)
    rows = Run(spark, sf_dir).extract("payments")
    from shoplake.operators.dedup import latest_per_key
    from shoplake.operators.ingest import upsert
    batch = latest_per_key(rows.filter(F.col("modified_ts") > F.lit("2026-07-01 00:00:00").cast("timestamp")),
                           "payment_id")
    assert _rows(upsert(once, batch, "payment_id")) == _rows(once)


def test_lateness_bound_only_drops_late_events(spark, sf_dir):
    from shoplake.plans import realtime_jobs
    full = {(r.bucket_start, r.channel): r.orders
            for r in realtime_jobs.rt_orders_by_channel(spark, sf_dir).collect()}
    bounded = realtime_jobs.rt_orders_by_channel(spark, sf_dir, lateness="1 hour").collect()
    assert bounded and all(r.orders <= full[(r.bucket_start, r.channel)] for r in bounded)
