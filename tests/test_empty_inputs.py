"""Jobs on empty extracts: typed, mostly empty results instead of failures."""

import os

import pyarrow.parquet as pq
import pytest

from shoplake.plans import (derive_jobs, gold_jobs, ingest_jobs, measure_jobs, ml_jobs,
                            monitoring_jobs, quality_jobs, realtime_jobs, report_jobs,
                            security_jobs, silver_jobs)

JOBS = [gold_jobs.sales_monthly, gold_jobs.dim_date, silver_jobs.silver_orders,
        silver_jobs.dq_issue_log, measure_jobs.sales_to_date, measure_jobs.product_sales_rank,
        measure_jobs.daily_pulse, report_jobs.customer_cohorts, derive_jobs.dense_row_ids,
        quality_jobs.dq_orphan_keys, monitoring_jobs.dq_issue_trend, security_jobs.rls_sales,
        ingest_jobs.bronze_incremental_load, realtime_jobs.rt_kpi_snapshot,
        realtime_jobs.alert_inventory_cooldown, realtime_jobs.rt_anomalies, ml_jobs.return_risk]


@pytest.fixture(scope="module")
def empty_dir(sf_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(sf_dir, name))
            pq.write_table(table.slice(0, 0), str(folder / name))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_empty_extracts(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is gold_jobs.dim_date:
        assert len(rows) == 396  # today - 1 year .. today + 30
    elif job in (measure_jobs.daily_pulse, realtime_jobs.rt_kpi_snapshot):
        assert len(rows) == 1
    elif job is measure_jobs.sales_to_date:
        assert len(rows) == 396 and all(r.sales_mtd is None for r in rows)
    else:
        assert rows == []
