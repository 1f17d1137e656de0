"""Bronze ingest jobs: full and incremental loads with a watermark table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators import ingest
from shoplake.operators.dedup import latest_per_key
from shoplake.plans import sqlparts
from shoplake.plans.context import Run
from shoplake.session import as_utc
from shoplake.sources.extracts import EXTRACT_KEYS, read_table
from shoplake.sources.lake import Lake

SOURCE = "operational_db"
# Cut times of the scheduled incremental runs; the last run takes everything.
INCREMENTAL_CUTS = [datetime(2025, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc),
                    datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
                    datetime(2026, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc),
                    datetime(9999, 12, 31, tzinfo=timezone.utc)]


def _from_micros(micros: int | None) -> datetime | None:
    """Epoch microseconds to an aware UTC datetime, independent of local zones."""
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


class BronzeLoader:
    """Loads extracts into bronze tables of one lake and keeps their watermarks."""

    def __init__(self, spark: SparkSession, data_dir: str, lake: Lake | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = lake or Lake.for_source(spark, data_dir)

    def watermarks(self) -> DataFrame:
        """The control table, created with one row per table at first use."""
        if not self.lake.has_current("control", "load_watermarks"):
            self.lake.replace_version(ingest.initial_watermarks(self.spark, list(EXTRACT_KEYS)),
                                      "control", "load_watermarks")
        return self.lake.read_current("control", "load_watermarks")

    def stored_marks(self) -> dict[str, tuple]:
        """Watermark and update time per table (a handful of control rows)."""
        rows = self.watermarks().select(
            "table_name", F.unix_micros("last_modified_ts").alias("m"),
            F.unix_micros("updated_at").alias("u")).collect()
        return {r["table_name"]: (_from_micros(r["m"]), _from_micros(r["u"])) for r in rows}

    def _commit_marks(self, marks: dict[str, tuple], moved: dict[str, datetime | None],
                      run_ts: datetime, replace: bool = False) -> None:
        """Write the control table once per run.

        Incremental runs only move a watermark forward. A full load sets it to
        the extract's greatest ``modified_ts`` (back to the initial value for
        an empty extract), since bronze now holds exactly that extract.
        """
        rows = []
        for table, (last, updated) in marks.items():
            if table in moved and replace:
                new = moved[table] or ingest.INITIAL_WATERMARK.replace(tzinfo=timezone.utc)
                last, updated = new, run_ts
            else:
                new = moved.get(table)
                if new is not None and (last is None or new > last):
                    last, updated = new, run_ts
            rows.append((table, last, updated))
        self.lake.replace_version(self.spark.createDataFrame(rows, ingest.WATERMARK_SCHEMA),
                                  "control", "load_watermarks")

    def _extent(self, rows: DataFrame, table: str) -> tuple[datetime | None, list[int]]:
        """Greatest ``modified_ts`` of some rows (None without rows) and the key blocks
        they belong to, of which a table has a bounded number."""
        newest, blocks = rows.agg(F.unix_micros(F.max("modified_ts")),
                                  F.collect_set(self.lake.block_of(EXTRACT_KEYS[table]))).first()
        return _from_micros(newest), blocks

    def _land(self, table: str, batch_rows: DataFrame, blocks: list[int], run_ts: datetime, run_id: str,
              replace: bool) -> None:
        key = EXTRACT_KEYS[table]
        batch = ingest.bronze_batch(batch_rows, key, run_ts, run_id, SOURCE)
        if not blocks:
            self.lake.replace_version(batch, "bronze", table)
        elif replace or not self.lake.has_current("bronze", table):
            self.lake.replace_blocks(batch, "bronze", table, key)
        elif (sorted((stored := self.lake.read_current("bronze", table)).dtypes) == sorted(batch.dtypes)
              and self.lake.adds_loads("bronze", table, blocks)):
            self.lake.add_load(ingest.without_known_unkeyed(batch, stored, key), "bronze", table, key)
        else:
            self.lake.update_blocks("bronze", table, key, blocks, lambda stored: ingest.upsert(stored, batch, key))

    def full_load(self, tables: list[str], run_ts: datetime, run_id: str) -> None:
        """Replace bronze tables (rows and schema) with the extracts' latest states."""
        marks = self.stored_marks()
        moved = {}
        for t in tables:
            rows = read_table(self.spark, self.data_dir, t)
            moved[t], blocks = self._extent(rows, t)
            self._land(t, rows, blocks, run_ts, run_id, True)
        self._commit_marks(marks, moved, run_ts, replace=True)

    def incremental_load(self, tables: list[str], cut: datetime, run_ts: datetime,
                         run_id: str) -> dict[str, str]:
        """One scheduled run up to ``cut``: per table 'skipped' or 'merged'.

        A merge rewrites only the blocks of keys that the batch has rows of. If these
        are most of the table, it adds the batch's rows and leaves the stored ones.

        Bronze tables are committed before the watermarks, so a stop in
        between only makes the next run re-apply the same batch, which
        changes nothing.
        """
        marks = self.stored_marks()
        moved, actions = {}, {}
        for table in tables:
            rows = read_table(self.spark, self.data_dir, table)
            batch_rows = ingest.scan_incremental(rows, marks.get(table, (None, None))[0], cut)
            # modified_ts is always set, so the batch's newest time also says
            # whether the batch is empty: one small job instead of two
            newest, blocks = self._extent(batch_rows, table)
            if newest is None:
                actions[table] = "skipped"
                continue
            self._land(table, batch_rows, blocks, run_ts, run_id, False)
            moved[table] = newest
            actions[table] = "merged"
        if moved:
            self._commit_marks(marks, moved, run_ts)
        return actions


def bronze_full_load(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Full load of all six extracts; returns the orders bronze table."""
    run = Run(spark, data_dir, run_ts)
    run_id = run_id or "bronze-full-" + run.run_ts.strftime("%Y%m%dT%H%M%SZ")
    loader = BronzeLoader(spark, data_dir)
    loader.full_load(list(EXTRACT_KEYS), run.run_ts, run_id)
    return loader.lake.read_current("bronze", "shop_orders")


def bronze_incremental_load(spark: SparkSession, data_dir: str, cuts: list[datetime] | None = None,
                            tables: list[str] | None = None) -> DataFrame:
    """Scheduled incremental runs of all six extracts; returns the orders bronze table.

    Each run's lineage time is its cut (or now, for the open-ended last run).
    Rerunning, or resuming after a stop, reads only rows past the watermark.
    """
    Run(spark, data_dir)
    loader = BronzeLoader(spark, data_dir)
    for cut in cuts or INCREMENTAL_CUTS:
        run_ts = min(cut, datetime(2027, 1, 1, tzinfo=timezone.utc))
        run_id = "bronze-incr-" + run_ts.strftime("%Y%m%dT%H%M%SZ")
        loader.incremental_load(tables or list(EXTRACT_KEYS), cut, run_ts, run_id)
    if loader.lake.has_current("bronze", "shop_orders"):
        return loader.lake.read_current("bronze", "shop_orders")
    # every run was empty: bronze holds nothing yet
    empty = read_table(spark, data_dir, "shop_orders").limit(0)
    return ingest.with_lineage(empty, datetime(1900, 1, 1, tzinfo=timezone.utc), "", SOURCE)


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark control table after incremental loads of all six extracts."""
    bronze_incremental_load(spark, data_dir)
    return BronzeLoader(spark, data_dir).watermarks()


def bronze_upsert_evolving_schema(spark: SparkSession, data_dir: str,
                                  cut: datetime | str = datetime(2026, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Upsert later payment states, which carry ``failure_reason``, into a
    target that lacks that column; the schema widens and old rows get null."""
    run = Run(spark, data_dir)
    rows = run.extract("payments")
    c = ts_lit(as_utc(cut))
    target = latest_per_key(rows.filter(F.col("modified_ts") <= c), "payment_id").drop("failure_reason")
    batch = latest_per_key(rows.filter(F.col("modified_ts") > c), "payment_id")
    return ingest.upsert(target, batch, "payment_id")


def source_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from a feed that omits currency and amounts, with the database defaults."""
    feed = Run(spark, data_dir).extract("shop_orders").drop(
        "currency", "subtotal_amount", "tax_amount", "shipping_amount", "total_amount")
    filled = ingest.apply_defaults(feed, ingest.SOURCE_DEFAULTS["shop_orders"])
    return filled.select("order_id", "modified_ts", "currency", "subtotal_amount", "tax_amount",
                         "shipping_amount", "total_amount")


# -- reference SQL ---------------------------------------------------------------
_ORDER_COLS = ", ".join(sqlparts.columns("shop_orders"))
BRONZE_FULL_LOAD_SQL = (f"SELECT {_ORDER_COLS}, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS bronze_ingest_ts, "
                        f"'bronze-full-20270101T000000Z' AS bronze_run_id, '{SOURCE}' AS bronze_source "
                        f"FROM ({sqlparts.latest_sql('shop_orders', 'order_id')})")
LOAD_WATERMARKS_SQL = """
SELECT t.table_name, t.m AS last_modified_ts FROM (
  SELECT 'customers' AS table_name, max(modified_ts) AS m FROM customers UNION ALL
  SELECT 'inventory', max(modified_ts) FROM inventory UNION ALL
  SELECT 'shop_orders', max(modified_ts) FROM shop_orders UNION ALL
  SELECT 'order_items', max(modified_ts) FROM order_items UNION ALL
  SELECT 'payments', max(modified_ts) FROM payments UNION ALL
  SELECT 'product_returns', max(modified_ts) FROM product_returns) t"""
_PAY_COLS = [c for c in sqlparts.columns("payments") if c != "failure_reason"]
BRONZE_UPSERT_EVOLVING_SCHEMA_SQL = f"""
WITH l AS ({sqlparts.latest_sql('payments', 'payment_id')}),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY modified_ts DESC) rn
      FROM payments WHERE modified_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY modified_ts DESC) rn
      FROM payments WHERE modified_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00') WHERE rn = 1)
SELECT {', '.join(_PAY_COLS)}, CAST(NULL AS VARCHAR) AS failure_reason FROM t WHERE payment_id NOT IN (SELECT payment_id FROM b)
UNION ALL SELECT {', '.join(_PAY_COLS)}, failure_reason FROM b"""
SOURCE_DEFAULTS_SQL = """
SELECT order_id, modified_ts, 'USD' AS currency, CAST(0 AS DECIMAL(18,2)) AS subtotal_amount,
       CAST(0 AS DECIMAL(18,2)) AS tax_amount, CAST(0 AS DECIMAL(18,2)) AS shipping_amount,
       CAST(0 AS DECIMAL(18,2)) AS total_amount FROM shop_orders"""
