"""The three facts kept current through monthly loads, without rebuilding them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators import incremental, silver, star
from shoplake.plans.context import Run
from shoplake.sources.lake import Lake

REPORT_SCHEMA = ("load_month date, fact_name string, rows_added bigint, rows_changed bigint, rows_removed bigint, "
                 "row_count bigint, amount_sum decimal(28,2)")
FACTS = {"fact_sales": ("order_item_id", "sales_amount"), "fact_payments": ("payment_id", "amount"),
         "fact_returns": ("return_id", "refund_amount")}
SILVER = {"orders": ("shop_orders", silver.silver_orders), "order_items": ("order_items", silver.silver_order_items),
          "payments": ("payments", silver.silver_payments), "returns": ("product_returns", silver.silver_returns)}
KEYS = {"orders": "order_id", "order_items": "order_item_id", "payments": "payment_id", "returns": "return_id"}
# which keys of a table were ever tied to a parent, so that a changed parent finds them
LINKS = {"lines_of_orders": ("order_items", "order_id"), "returns_of_lines": ("returns", "order_item_id")}
BUCKET_ROWS = 1 << 19  # rows of the largest extract that share a bucket


def next_month(month: date) -> date:
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


class MonthlyLoads:
    """The stored facts of one lake, the silver rows behind them, and the loads they hold.

    Each table is a log to which every load adds rows under a name of its own.
    A load's report is written last and keeps that name, which marks the load
    as done: after a stop the next run repeats at most one load, and what the
    stopped one had written is never read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lake: Lake | None = None):
        self.run = Run(spark, data_dir)
        self.spark, self.lake = spark, lake or Lake.for_source(spark, data_dir)

    @cached_property
    def done(self) -> dict[date, Row]:
        """The name of each load that is done, and the number of buckets."""
        files = [f for part in self._reports().values() for f in part.inputFiles()]
        if not files:
            return {}
        return {r.load_month: r for r in self.spark.read.parquet(*files).select("load_month", "load", "buckets").distinct().collect()}

    @cached_property
    def buckets(self) -> int:
        """Into how many buckets the logs are dealt: set by the first load, from the rows of the largest extract."""
        if self.done:
            return self.done[max(self.done)].buckets
        return 1 + max(self.run.extract(extract).count() for extract, _ in SILVER.values()) // BUCKET_ROWS

    @cached_property
    def tables(self) -> dict[str, str]:
        """The logs' names in the catalog."""
        layout = {t: (KEYS[t], clean(self.run.extract(extract), self.run.run_ts)) for t, (extract, clean) in SILVER.items()}
        layout |= {t: (parent, layout[child][1].select(parent, KEYS[child])) for t, (child, parent) in LINKS.items()}
        for fact, (key, amount) in FACTS.items():
            rows = getattr(self.run, fact)
            layout[fact] = key, incremental.fact_changes(rows, rows, key, amount)
        return {t: self.lake.bucketed("monthly_logs", t, rows.withColumn("load", F.lit("")).schema, key, self.buckets)
                for t, (key, rows) in layout.items()}

    def _write(self, table: str, load: str, rows: DataFrame) -> DataFrame:
        """Add a load's rows to a log; returns them read back."""
        stored = self.spark.table(self.tables[table])
        rows.withColumn("load", F.lit(load)).select(*stored.columns).write.insertInto(self.tables[table])
        return self.spark.table(self.tables[table]).filter(F.col("load") == load)

    def _log(self, table: str, until: date, *more: str) -> DataFrame:
        """A log's rows from the loads done up to a month, and from those named."""
        loads = [r.load for month, r in self.done.items() if month <= until]
        return self.spark.table(self.tables[table]).filter(F.col("load").isin(*loads, *more))

    def months(self) -> list[date]:
        """The months from the earliest to the latest change in any of the four extracts."""
        spans = None
        for extract, _ in SILVER.values():
            span = self.run.extract(extract).agg(F.min("modified_ts").alias("a"), F.max("modified_ts").alias("b"))
            spans = span if spans is None else spans.unionByName(span)
        first, last = spans.agg(F.trunc(F.min("a"), "month"), F.trunc(F.max("b"), "month")).first()
        out = [first] if first else []
        while out and out[-1] < last:
            out.append(next_month(out[-1]))
        return out

    def _reports(self) -> dict[date, DataFrame]:
        layer = "monthly/report"
        parts = {date.fromisoformat(n): self.lake.read_current(layer, n) for n in self.lake.names(layer)
                 if self.lake.has_current(layer, n)}
        # a report without a load's name belongs to tables stored another way, which are built anew
        return {month: part for month, part in parts.items() if "load" in part.columns}

    def report(self) -> dict[date, DataFrame]:
        """The reports of all loads that are done."""
        return {month: part.drop("load", "buckets") for month, part in self._reports().items()}

    def current(self, fact: str, until: date = date.max) -> DataFrame:
        """A stored fact as it is after a load."""
        return (incremental.latest_of_log(self._log(fact, until), FACTS[fact][0]).filter("change != 'removed'")
                .drop("change", "old_amount", "load"))

    def load(self, month: date, totals: dict[str, tuple]) -> dict[str, tuple]:
        """Take in the rows modified in one month; returns each fact's new row count and amount."""
        start, end = [ts_lit(datetime(d.year, d.month, 1, tzinfo=timezone.utc)) for d in (month, next_month(month))]
        load, n = f"{month.isoformat()} {uuid4().hex}", self.buckets  # names sort by month
        before = date.fromordinal(month.toordinal() - 1)

        def land(table: str) -> DataFrame:
            extract, clean = SILVER[table]
            rows = self.run.extract(extract).filter((F.col("modified_ts") >= start) & (F.col("modified_ts") < end))
            return self._write(table, load, incremental.silver_part(rows, clean, KEYS[table], n, self.run.run_ts))

        def link(table: str) -> None:
            child, parent = LINKS[table]
            pairs = part[child].select(parent, KEYS[child]).dropna()
            self._write(table, load, pairs.repartition(n, parent))

        def affected(table: str, parents: str) -> DataFrame:
            child, parent = LINKS[table]
            return incremental.affected_keys(self._log(table, before), part[child], KEYS[child], parent, part[parents], n)

        def current(table: str, keys: DataFrame) -> DataFrame:
            return silver.clean_rows(incremental.current_rows(self._log(table, before, load), KEYS[table], keys))

        def change(fact: str) -> Row:
            key, amount = FACTS[fact]
            if fact == "fact_payments":
                keys = incremental.dealt_keys(part["payments"], key, n)
                new = star.fact_payments(silver.clean_rows(part["payments"]))
            elif fact == "fact_sales":
                keys = affected("lines_of_orders", "orders")
                lines = current("order_items", keys)
                new = star.fact_sales(current("orders", incremental.dealt_keys(lines, "order_id", n)), lines).repartition(n, key)
            else:
                keys = affected("returns_of_lines", "order_items")
                returns = current("returns", keys)
                lines = current("order_items", incremental.dealt_keys(returns, "order_item_id", n))
                new = star.fact_returns(returns, lines).repartition(n, key)
            old = incremental.current_rows(self._log(fact, before), key, keys).filter("change != 'removed'").select(*new.columns)
            changes = self._write(fact, load, incremental.fact_changes(old, new, key, amount))
            return incremental.change_counts(changes, fact, amount).first()

        self.tables  # known to the catalog before threads use them
        with ThreadPoolExecutor(len(SILVER)) as pool:
            part = dict(zip(SILVER, pool.map(land, SILVER)))
        with ThreadPoolExecutor(len(FACTS) + len(LINKS)) as pool:
            links = pool.map(link, LINKS)
            counts = list(pool.map(change, FACTS))
            list(links)
        rows = []
        for c in counts:
            count, money = totals.get(c.fact_name, (0, 0))
            totals[c.fact_name] = count, money = count + c.rows_added - c.rows_removed, money + c.moved
            rows.append((month, c.fact_name, c.rows_added, c.rows_changed, c.rows_removed, count, money, load, n))
        report = self.spark.createDataFrame(rows, f"{REPORT_SCHEMA}, load string, buckets int").coalesce(1)
        self.lake.replace_version(report, "monthly/report", month.isoformat())
        self.done[month] = Row(load_month=month, load=load, buckets=n)
        return totals


def incremental_star_refresh(spark: SparkSession, data_dir: str, until: date | None = None) -> DataFrame:
    """Load every month that is not in yet (up to ``until``) and report what each load changed.

    One row per load and fact: keys added, changed and removed, and the fact's
    rows and amount after it.
    """
    loads = MonthlyLoads(spark, data_dir)
    done = loads.report()
    totals = {r.fact_name: (r.row_count, r.amount_sum) for r in done[max(done)].collect()} if done else {}
    for month in loads.months():
        if (not done or month > max(done)) and (until is None or month <= until):
            totals = loads.load(month, totals)
    out = spark.createDataFrame([], REPORT_SCHEMA)
    for _, part in sorted(loads.report().items()):
        out = out.unionByName(part)
    return out
