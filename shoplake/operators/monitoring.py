"""Monitoring: per-table metrics, run log, and trends across scheduled runs.

Trends over a series of month-end runs are computed in one pass over each
table: every row is assigned to the first run that sees it (its month end),
counts and maxima are taken per run bucket, and running sums or maxima over
the handful of runs give each run's view. No run re-scans the table.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import date_lit, ts_lit

METRICS_SCHEMA = ("run_id string, run_ts timestamp, table_name string, row_count bigint, "
                  "distinct_key_count bigint, duplicate_key_count bigint, null_key_count bigint, "
                  "min_ts timestamp, max_ts timestamp, notes string")
RUN_LOG_SCHEMA = ("run_id string, pipeline_name string, stage string, run_date string, "
                  "run_ts timestamp, status string, message string")

FIRST_RUN = date(2025, 1, 31)
LAST_RUN = date(2026, 12, 31)


def table_metrics(df: DataFrame | None, table: str, key: str | list[str], ts_col: str | None,
                  run_id: str, run_ts: datetime, spark=None) -> DataFrame:
    """One metrics row for a table: rows, distinct keys (null counts as one
    value), duplicates, null keys and time range, all from one aggregate.
    A key of several columns is null if any of them is. A missing table gives
    null metrics and the note 'skipped'."""
    if df is None:
        return spark.createDataFrame(
            [(run_id, run_ts, table, None, None, None, None, None, None, "skipped")],
            METRICS_SCHEMA)
    parts = [key] if isinstance(key, str) else key
    ts = F.col(ts_col) if ts_col else F.lit(None).cast("timestamp")
    k = F.when(reduce(and_, [F.col(c).isNotNull() for c in parts]), F.struct(*parts))
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(k).alias("_dk"),
                 F.count_if(k.isNull()).alias("null_key_count"),
                 F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))
    distinct = (F.col("_dk") + F.when(F.col("null_key_count") > 0, 1).otherwise(0)).cast("long")
    return agg.select(
        F.lit(run_id).alias("run_id"), ts_lit(run_ts).alias("run_ts"), F.lit(table).alias("table_name"),
        "row_count", distinct.alias("distinct_key_count"),
        (F.col("row_count") - distinct).alias("duplicate_key_count"), "null_key_count",
        "min_ts", "max_ts", F.lit(None).cast("string").alias("notes"))


def run_log_row(spark, run_id: str, pipeline: str, stage: str, run_ts: datetime, status: str,
                message: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, pipeline, stage, run_ts.strftime("%Y-%m-%d"), run_ts, status, message)],
        RUN_LOG_SCHEMA)


def run_durations(run_log: DataFrame) -> DataFrame:
    """Start, end, duration and final status per run and stage."""
    started = F.col("status") == "STARTED"
    g = run_log.groupBy("run_id", "pipeline_name", "stage").agg(
        F.min(F.when(started, F.col("run_ts"))).alias("start_ts"),
        F.max(F.when(~started, F.col("run_ts"))).alias("end_ts"),
        F.max_by(F.col("status"), F.struct(F.col("run_ts"), (~started).alias("_fin")))
        .alias("final_status"))
    secs = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1e6
    return g.select("run_id", "pipeline_name", "stage", "start_ts", "end_ts",
                    secs.alias("duration_seconds"), "final_status")


# -- month-end run series -------------------------------------------------------
def run_dates(spark_df: DataFrame, first: date = FIRST_RUN, last: date = LAST_RUN) -> DataFrame:
    """The month-end run dates from ``first`` to ``last`` (one row each)."""
    months = F.sequence(F.trunc(date_lit(first), "month"), F.trunc(date_lit(last), "month"),
                        F.expr("interval 1 month"))
    return (spark_df.sparkSession.range(1)
            .select(F.explode(months).alias("m"))
            .select(F.last_day("m").alias("run_date")))


def run_time(run_date: Column) -> Column:
    """A run sees rows up to 23:59:59.999999 UTC on its run date."""
    return F.timestamp_micros(F.unix_micros(F.to_timestamp(run_date)) + 86_400_000_000 - 1)


def run_bucket(ts: Column, first: date = FIRST_RUN) -> Column:
    """The first run that sees a row modified at ``ts``."""
    return F.greatest(F.last_day(F.to_date(ts)), date_lit(first))


def _visible(df: DataFrame, last: date = LAST_RUN) -> DataFrame:
    return (df.withColumn("run_date", run_bucket(F.col("modified_ts")))
            .filter(F.col("run_date") <= date_lit(last)))


def _every_run(per_run: DataFrame, tables: list[str]) -> DataFrame:
    """``per_run`` with a row for each of the tables in each run, null where it has none."""
    names = F.explode(F.array(*map(F.lit, tables)))
    return (run_dates(per_run).select("run_date", names.alias("table_name"))
            .join(per_run, ["table_name", "run_date"], "left"))


def row_count_trend(extracts: dict[str, DataFrame]) -> DataFrame:
    """Visible rows per table and run, and the change since the table's previous run."""
    return _running(extracts, F.count(F.lit(1)), "row_count", "sum")


def table_freshness(extracts: dict[str, DataFrame]) -> DataFrame:
    """Newest visible ``modified_ts`` per table and run, its age, and whether it moved."""
    return _running(extracts, F.max("modified_ts"), "max_ts", "max")


def _running(extracts: dict[str, DataFrame], agg: Column, name: str, how: str) -> DataFrame:
    parts = None
    for table, df in extracts.items():
        per = _visible(df.select("modified_ts")).groupBy("run_date").agg(agg.alias("_v"))
        part = per.select(F.lit(table).alias("table_name"), "run_date", "_v")
        parts = part if parts is None else parts.unionByName(part)
    grid = _every_run(parts, list(extracts))
    upto = Window.partitionBy("table_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    running = (F.sum("_v") if how == "sum" else F.max("_v")).over(upto)
    seen = grid.withColumn(name, running).filter(F.col(name).isNotNull())
    prev = F.lag(name).over(Window.partitionBy("table_name").orderBy("run_date"))
    if how == "sum":
        return seen.select("run_date", "table_name", F.col(name).cast("long").alias(name),
                           (F.col(name) - prev).cast("long").alias("change"))
    age = (F.unix_micros(run_time(F.col("run_date"))) - F.unix_micros(F.col(name))) / 3.6e9
    return seen.select("run_date", "table_name", name, age.alias("age_hours"),
                       (F.col(name) > prev).alias("moved"))


def issue_trend(tables: dict[str, tuple[DataFrame, str, Column]]) -> DataFrame:
    """Quarantined rows per table in each month-end silver run.

    ``tables`` maps a silver table name to (extract, key, quarantine rule).
    Per key, only the state in force at the end of each run bucket matters;
    a key adds +1 to the running count when its state turns bad and -1 when
    it turns good again, so each run's count is a running sum of these steps.
    Null-key rows are all quarantined from the run that first sees them.
    """
    out = None
    for table, (df, key, rule) in tables.items():
        cols = df.columns
        rest = [c for c in cols if c != "modified_ts"]
        seen = _visible(df)
        states = (seen.filter(F.col(key).isNotNull())
                  .groupBy(key, "run_date").agg(F.max(F.struct("modified_ts", *rest)).alias("_s"))
                  .select(key, "run_date", *[F.col("_s." + c).alias(c) for c in cols if c != key]))
        bad = F.coalesce(rule, F.lit(True)).cast("int")
        flagged = states.select(key, "run_date", bad.alias("_bad"))
        prev = F.coalesce(F.lag("_bad").over(Window.partitionBy(key).orderBy("run_date")), F.lit(0))
        steps = flagged.select("run_date", (F.col("_bad") - prev).alias("_step"))
        nulls = (seen.filter(F.col(key).isNull()).dropDuplicates()
                 .select("run_date", F.lit(1).alias("_step")))
        per_run = steps.unionByName(nulls).groupBy("run_date").agg(F.sum("_step").alias("_d"))
        part = per_run.select(F.lit(table).alias("table_name"), "run_date", "_d")
        out = part if out is None else out.unionByName(part)
    grid = _every_run(out, list(tables))
    upto = Window.partitionBy("table_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.withColumn("issue_count", F.sum("_d").over(upto).cast("long"))
    return counted.filter(F.col("issue_count") > 0).select("run_date", "table_name", "issue_count")



def layer_counts_tagged(tagged: DataFrame, table: str, key: str, amount: str) -> DataFrame:
    """Bronze, silver-clean and silver-quarantine counts from the tagged latest
    states in one aggregate pass, as three rows (one per layer). A key has one
    latest state, so counting keys counts distinct ones."""
    q, k, a = F.col("quarantined"), F.col(key), F.col(amount)

    def figures(rows: Column | None):
        keep = (lambda c: c) if rows is None else (lambda c: F.when(rows, c))
        return (F.count(keep(F.lit(1))).alias("r"), F.count(keep(k)).alias("d"),
                F.sum(keep(a)).cast("decimal(38,2)").alias("s"))

    parts = {"bronze": None, "silver_clean": ~q, "silver_quarantine": q}
    aggs = []
    for layer, rows in parts.items():
        r, d, s_ = figures(rows)
        aggs += [r.alias(f"{layer}_r"), d.alias(f"{layer}_d"), s_.alias(f"{layer}_s")]
    one = tagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(layer).alias("layer"), F.col(f"{layer}_r").alias("row_count"),
                              F.col(f"{layer}_d").alias("distinct_keys"),
                              F.col(f"{layer}_s").alias("amount_sum")) for layer in parts])
    return one.select(F.explode(rows).alias("_l")).select(
        F.lit(table).alias("table_name"), "_l.layer", "_l.row_count", "_l.distinct_keys",
        "_l.amount_sum")
