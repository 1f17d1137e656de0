"""Invariants over whole tables: partitions of silver, sound history, views
that reconcile with facts, and streaming joins equal to their batch form."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import realtime, silver, views
from shoplake.plans import realtime_jobs
from shoplake.plans.context import Run
from shoplake.streaming.ingest import EventPaths, event_stream, feed_stream, read_events, start_event_ingest
from tests.compare import canonical_rows


def test_clean_and_quarantine_partition_latest_states(spark, odd_dir):
    run = Run(spark, odd_dir)
    for attr, key in [("silver_orders", "order_id"), ("silver_order_items", "order_item_id"),
                      ("silver_payments", "payment_id"), ("silver_returns", "return_id"),
                      ("silver_inventory", "product_id")]:
        tagged = getattr(run, attr)
        keyed = tagged.filter(F.col(key).isNotNull())
        assert keyed.count() == keyed.select(key).distinct().count(), attr
        assert silver.clean_rows(tagged).filter(F.col(key).isNull()).count() == 0, attr
        both = silver.clean_rows(tagged).count() + silver.quarantine_rows(tagged).count()
        assert both == tagged.count(), attr


def test_history_has_one_current_version_and_adjoining_intervals(spark, odd_dir):
    hist = Run(spark, odd_dir).customer_history
    current = hist.filter("is_current").groupBy("customer_id").count()
    assert current.filter("count != 1").count() == 0
    assert current.count() == hist.select("customer_id").distinct().count()
    w = Window.partitionBy("customer_id").orderBy("effective_start_ts")
    gaps = (hist.withColumn("_next", F.lead("effective_start_ts").over(w))
            .filter(F.col("_next").isNotNull() & (F.col("_next") != F.col("effective_end_ts"))))
    assert gaps.count() == 0
    same = (hist.withColumn("_prev", F.lag("attr_hash").over(w))
            .filter(F.col("_prev") == F.col("attr_hash")))
    assert same.count() == 0


def test_view_totals_equal_fact_totals(spark, sf_dir):
    star = Run(spark, sf_dir).star
    fact = star.fact_sales.agg(F.sum("sales_amount"), F.sum("quantity"),
                               F.countDistinct("order_id")).first()
    monthly = views.sales_monthly(star).agg(F.sum("total_sales"), F.sum("units_sold"),
                                            F.sum("total_orders")).first()
    assert tuple(fact) == tuple(monthly)
    channel = views.sales_by_channel(star).agg(F.sum("total_sales")).first()[0]
    assert channel == fact[0]


def test_streaming_top_seller_units_equal_batch(spark, sf_dir, tmp_path):
    paths = EventPaths(str(tmp_path / "events"))
    for q in start_event_ingest(feed_stream(spark, sf_dir), paths):
        q.awaitTermination()
    items = Run(spark, sf_dir).clean("order_items")
    totals = realtime_jobs.order_totals(spark, paths)
    q = totals.start(event_stream(spark, paths, max_files_per_trigger=1), realtime.order_activity, paths.checkpoint("activity"))
    q.awaitTermination()
    assert q.lastProgress["stateOperators"] == []
    seen = totals.rows()
    got = realtime.seller_units(seen, items)
    batch = realtime.seller_units(realtime.order_activity(read_events(spark, paths)), items)
    rows = lambda df: canonical_rows([tuple(r) for r in df.select("bucket_start", "product_id", "units").collect()])
    assert rows(got) == rows(batch)
