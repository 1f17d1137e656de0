"""Plan shape: filters reach the scan, columns are pruned, batch plans stay on
the JVM, the calendar is broadcast and ordering never runs as one task."""

from datetime import datetime, timezone

import pytest

from shoplake.operators import measures, realtime, views
from shoplake.plans import derive_jobs, gold_jobs, measure_jobs, quality_jobs, report_jobs
from shoplake.plans.context import Run
from shoplake.sources.events import parse_events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sf_dir):
    return Run(spark, sf_dir)


def test_time_filter_and_projection_reach_the_scan(spark, run):
    events = parse_events(run.extract("event_feed"))
    text = plan(realtime.kpi_snapshot(events.filter("msg_seq > 0"),
                                      datetime(2026, 6, 1, tzinfo=timezone.utc)))
    assert "PushedFilters: [IsNotNull(msg_seq), GreaterThan(msg_seq,0)]" in text


def test_published_fact_prunes_partitions_and_columns(spark, sf_dir):
    from pyspark.sql import functions as F
    from shoplake.sources.lake import Lake
    gold_jobs.fact_sales(spark, sf_dir)
    published = Lake.for_source(spark, sf_dir).read_current("gold", "fact_sales")
    text = plan(published.filter(F.col("month") == 202603).groupBy("product_id")
                .agg(F.sum("sales_amount")))
    assert "PartitionFilters: [isnotnull(month" in text
    assert "ReadSchema: struct<product_id:bigint,sales_amount:decimal(18,2)>" in text


def test_batch_measures_have_no_python_udfs(spark, sf_dir):
    for job in (gold_jobs.sales_daily, measure_jobs.sales_to_date, measure_jobs.product_sales_rank,
                report_jobs.customer_cohorts, derive_jobs.dense_row_ids, measure_jobs.exec_health):
        text = plan(job(spark, sf_dir))
        assert "Python" not in text and "ArrowEvalPython" not in text, job.__name__


def test_calendar_is_broadcast(run):
    text = plan(views.returns_summary(run.star))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_global_rank_is_not_a_single_partition_window(run):
    text = plan(measures.product_sales_rank(run.star))
    windows = [line for line in text.splitlines() if "Window [" in line and "rank" in line.lower()]
    assert not any("SinglePartition" in line for line in windows)
    assert "hashpartitioning(_range#" in text


def test_latest_state_is_reduced_before_the_shuffle(run):
    text = plan(run.silver_orders)
    assert "partial_max" in text


AUDITED = [gold_jobs.sales_daily, gold_jobs.sales_monthly, gold_jobs.returns_summary,
           measure_jobs.sales_to_date, measure_jobs.net_sales_year_over_year,
           measure_jobs.customer_sales_rank, measure_jobs.exec_health, measure_jobs.customer_kpis,
           measure_jobs.kpi_table, report_jobs.customer_cohorts, report_jobs.seasonal_trends,
           report_jobs.payment_failure_reasons, derive_jobs.dense_row_ids]


@pytest.mark.parametrize("job", AUDITED, ids=[j.__name__ for j in AUDITED])
def test_single_partition_exchanges_only_follow_partial_aggregates(spark, sf_dir, job):
    import re
    lines = plan(job(spark, sf_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = re.sub(r"[\s:+-]+", " ", lines[i + 1]).strip()
            assert child.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate",
                                     "TakeOrdered")), (job.__name__, child)
    assert not any(k in "\n".join(lines) for k in ("ArrowEvalPython", "BatchEvalPython",
                                                   "FlatMapGroupsInPandas"))


@pytest.mark.parametrize("job", [measure_jobs.sales_to_date, measure_jobs.sales_year_over_year, measure_jobs.customer_kpis])
def test_sales_are_joined_once_for_totals_and_calendar(spark, sf_dir, job):
    df = job(spark, sf_dir)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "order_items.parquet" in line]
    assert len(scans) == 1


def test_orphan_keys_sort_only_the_columns_that_decide(spark, sf_dir):
    scans = [line for line in plan(quality_jobs.dq_orphan_keys(spark, sf_dir)).splitlines() if "FileScan" in line]
    assert scans and not any(c in line for line in scans for c in ("payment_method", "correlation_id", "line_total", "refund_amount"))
