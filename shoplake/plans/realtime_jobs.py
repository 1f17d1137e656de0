"""Live-event jobs: ingest, streaming aggregates, snapshot KPIs and alerts.

Streaming jobs run their queries to the end of the available feed
(``availableNow``) and return the sink table; ``start_live_jobs`` starts the
same queries with a processing-time trigger so they run continuously, and
every query resumes from its own checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplake.operators import realtime
from shoplake.plans.context import Run
from shoplake.plans.sqlparts import STAR_CTES
from shoplake.session import as_utc
from shoplake.sources.events import parse_events
from shoplake.sources.lake import Lake
from shoplake.streaming import alerts, sinks
from shoplake.streaming.ingest import (EventPaths, event_stream, feed_stream, read_events,
                                       start_event_ingest)


def event_paths(spark: SparkSession, data_dir: str) -> EventPaths:
    return EventPaths(Lake.for_source(spark, data_dir).root + "/stream")


def ingest_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> EventPaths:
    """Bring the event table up to date with the feed in ``data_dir``."""
    paths = event_paths(spark, data_dir)
    for q in start_event_ingest(feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger),
                                paths):
        q.awaitTermination()
    return paths


def _run_update(spark: SparkSession, data_dir: str, name: str, build, keys: list[str],
                lateness: str | None = None) -> DataFrame:
    """Run one update-mode aggregate over the event stream; return its current rows.

    Without ``lateness`` every event counts however late it arrives, so the
    aggregate keeps state for every bucket; with it (say "2 days") Spark drops
    state, and events, older than the watermark.
    """
    paths = ingest_feed(spark, data_dir)
    stream = event_stream(spark, paths)
    if lateness:
        stream = stream.withWatermark("event_time", lateness)
        name = f"{name}_late{lateness.replace(' ', '')}"
    agg = build(stream)
    q = sinks.start_update_sink(agg, paths.sink(name), paths.checkpoint(name), keys)
    q.awaitTermination()
    return sinks.read_latest(spark, paths.sink(name), keys, agg.schema)


# Continuously maintained aggregates: name -> (builder over the event stream, sink keys)
LIVE_AGGREGATES = {
    "orders_by_channel_5minutes": (realtime.orders_by_channel, ["bucket_start", "channel"]),
    "revenue_by_country_5minutes": (realtime.revenue_by_country, ["bucket_start", "country"]),
    "payment_methods_5minutes": (realtime.payment_methods, ["bucket_start", "payment_type"]),
    "kpi_table": (realtime.kpi_windows, ["window_start"]),
    "distinct_orders_approx": (realtime.distinct_orders_approx, ["bucket_start"]),
}

_DAY = 86400


def order_totals(spark: SparkSession, paths: EventPaths) -> sinks.BatchTable:
    """Events per hour and order, added up from what each micro-batch had of them."""
    return sinks.BatchTable(
        spark, paths.sink("order_totals"),
        "bucket_start timestamp, order_id bigint, order_events bigint, failed_events bigint, order_amount double",
        place=F.floor(F.unix_seconds("bucket_start") / _DAY), sums=["order_events", "failed_events", "order_amount"])


def start_live_jobs(spark: SparkSession, data_dir: str, processing_time: str = "1 minute",
                    lateness: str | None = None, alert_lateness: str = "6 hours"):
    """Start the live side continuously: feed ingest, every bucketed aggregate
    and both low-stock alert streams, each with its own checkpoint so any of
    them can stop and resume independently. Returns the running queries.

    Sinks are the same as the run-to-end jobs, so a stopped deployment can be
    read (or resumed) with them.
    """
    Run(spark, data_dir)
    paths = event_paths(spark, data_dir)
    feed = feed_stream(spark, data_dir)
    queries = start_event_ingest(feed, paths, available_now=False, processing_time=processing_time)
    for name, (build, keys) in LIVE_AGGREGATES.items():
        events = event_stream(spark, paths)
        if lateness:
            events = events.withWatermark("event_time", lateness)
            name = f"{name}_late{lateness.replace(' ', '')}"
        queries.append(sinks.start_update_sink(build(events), paths.sink(name), paths.checkpoint(name), keys,
                                               available_now=False, processing_time=processing_time))
    queries.append(order_totals(spark, paths).start(event_stream(spark, paths), realtime.order_activity,
                                                    paths.checkpoint("order_totals"), False, processing_time))
    low = realtime.alert_inventory_low(event_stream(spark, paths))
    queries.append(sinks.start_append_sink(low, paths.sink("inventory_low"),
                                           paths.checkpoint("inventory_low"),
                                           available_now=False, processing_time=processing_time))
    cooldown = alerts.cooldown_stream(realtime.alert_inventory_low(event_stream(spark, paths)),
                                      lateness=alert_lateness)
    queries.append(sinks.start_append_sink(cooldown, paths.sink("inventory_cooldown_live"),
                                           paths.checkpoint("inventory_cooldown_live"),
                                           available_now=False, processing_time=processing_time))
    return queries


def event_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages parsed into typed event rows, with a malformed flag."""
    return parse_events(Run(spark, data_dir).extract("event_feed"))


def event_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after streaming the whole feed (exactly once)."""
    Run(spark, data_dir)
    return read_events(spark, ingest_feed(spark, data_dir))


def rt_orders_by_channel(spark: SparkSession, data_dir: str, bucket: str = "5 minutes",
                         lateness: str | None = None) -> DataFrame:
    """Order events per bucket and channel, maintained by a streaming query."""
    Run(spark, data_dir)
    return _run_update(spark, data_dir, "orders_by_channel_" + bucket.replace(" ", ""),
                       lambda ev: realtime.orders_by_channel(ev, bucket), ["bucket_start", "channel"],
                       lateness)


def rt_revenue_by_country(spark: SparkSession, data_dir: str, bucket: str = "5 minutes",
                          lateness: str | None = None) -> DataFrame:
    """Revenue and orders per bucket and country, maintained by a streaming query."""
    Run(spark, data_dir)
    return _run_update(spark, data_dir, "revenue_by_country_" + bucket.replace(" ", ""),
                       lambda ev: realtime.revenue_by_country(ev, bucket), ["bucket_start", "country"],
                       lateness)


def rt_payment_methods(spark: SparkSession, data_dir: str, bucket: str = "5 minutes",
                       lateness: str | None = None) -> DataFrame:
    """Payment failures per bucket and payment type, maintained by a streaming query."""
    Run(spark, data_dir)
    return _run_update(spark, data_dir, "payment_methods_" + bucket.replace(" ", ""),
                       lambda ev: realtime.payment_methods(ev, bucket), ["bucket_start", "payment_type"],
                       lateness)


def rt_kpi_table(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """KPIs over sliding 15-minute windows every 5 minutes, kept in a KPI table."""
    Run(spark, data_dir)
    return _run_update(spark, data_dir, "kpi_table", realtime.kpi_windows, ["window_start"], lateness)


def _order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and order, maintained by a streaming query without state."""
    paths = ingest_feed(spark, data_dir)
    totals = order_totals(spark, paths)
    totals.start(event_stream(spark, paths), realtime.order_activity, paths.checkpoint("order_totals")).awaitTermination()
    return totals.rows()


def rt_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and failed-payment events per customer and hour: the stream's
    counts per order, joined to the orders that have landed by now."""
    run = Run(spark, data_dir)
    return realtime.customer_activity(_order_activity(spark, data_dir), run.clean("orders"))


def rt_distinct_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per 5-minute bucket on the stream."""
    Run(spark, data_dir)
    return _run_update(spark, data_dir, "distinct_orders_approx", realtime.distinct_orders_approx,
                       ["bucket_start"])


def rt_top_sellers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top products per hour by units: the orders seen on the stream, joined to
    the order lines that have landed by now."""
    run = Run(spark, data_dir)
    units = realtime.seller_units(_order_activity(spark, data_dir), run.clean("order_items"))
    return realtime.top_sellers(units, n)


def rt_kpi_snapshot(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Dashboard KPIs at one instant (default: the newest event)."""
    Run(spark, data_dir)
    events = read_events(spark, ingest_feed(spark, data_dir))
    return realtime.kpi_snapshot(events, as_utc(as_of) if as_of else None)


def rt_recent_returns(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                      hours: float = 24) -> DataFrame:
    """Returns and refunds in a trailing window (default: before the newest return)."""
    run = Run(spark, data_dir)
    return realtime.recent_returns(run.clean("returns"), as_utc(as_of) if as_of else None,
                                   timedelta(hours=hours))


def rt_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute buckets whose order count departs from the trailing hour."""
    Run(spark, data_dir)
    return realtime.anomalies(read_events(spark, ingest_feed(spark, data_dir)))


def _alert_table(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    return Lake.for_source(spark, data_dir).overwrite(rows, "alerts", name)


def alert_payment_spike(spark: SparkSession, data_dir: str, window: str = "15 minutes",
                        threshold: int = 25) -> DataFrame:
    """Windows with at least ``threshold`` payment failures, written to the alert sink."""
    Run(spark, data_dir)
    events = read_events(spark, ingest_feed(spark, data_dir))
    return _alert_table(spark, data_dir, "payment_spike",
                        realtime.alert_payment_spike(events, window, threshold))


def alert_order_spike(spark: SparkSession, data_dir: str, window: str = "5 minutes",
                      threshold: int = 500) -> DataFrame:
    """Windows with at least ``threshold`` orders, written to the alert sink."""
    Run(spark, data_dir)
    events = read_events(spark, ingest_feed(spark, data_dir))
    return _alert_table(spark, data_dir, "order_spike",
                        realtime.alert_order_spike(events, window, threshold))


CHANNEL_SPIKE_SCHEMA = ("window_start timestamp, window_end timestamp, channel string, orders bigint, all_orders bigint, "
                        "top_country string")


def alert_order_spike_by_channel(spark: SparkSession, data_dir: str, minutes: int = 5, threshold: int = 200,
                                 processing_time: str | None = None, lateness: str | None = None) -> DataFrame | StreamingQuery:
    """Windows in which one channel's orders reach ``threshold``, kept current by a stream over the second feed.

    The stream counts orders per minute; each micro-batch then decides anew
    about the windows it touched, and its rows replace earlier ones of the
    same window and channel. With ``processing_time`` it runs on and the
    running query is returned, otherwise the alerts after the feed's end.
    ``lateness`` bounds the stream's state, and drops events that come later.
    """
    Run(spark, data_dir)
    paths, name, keys = event_paths(spark, data_dir), f"channel_spikes_{minutes}m_{threshold}", ["window_start", "channel"]
    events = parse_events(feed_stream(spark, data_dir, "peak_feed*.parquet"))
    if lateness:
        events, name = events.withWatermark("event_time", lateness), f"{name}_late{lateness.replace(' ', '')}"
    alerts_of = sinks.Derived(paths.sink(name), keys, lambda batch, counts: realtime.channel_spikes(batch, counts, minutes, threshold))
    query = sinks.start_update_sink(realtime.minute_orders(events), paths.sink(f"{name}_minutes"), paths.checkpoint(name),
                                    ["minute", "channel", "country"], processing_time is None, processing_time, alerts_of)
    if processing_time:
        return query
    query.awaitTermination()
    return sinks.read_latest(spark, paths.sink(name), keys, StructType.fromDDL(CHANNEL_SPIKE_SCHEMA))


def alert_inventory_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying low-stock event, streamed into the alert sink."""
    Run(spark, data_dir)
    paths = ingest_feed(spark, data_dir)
    rows = realtime.alert_inventory_low(event_stream(spark, paths))
    q = sinks.start_append_sink(rows, paths.sink("inventory_low"), paths.checkpoint("inventory_low"))
    q.awaitTermination()
    return sinks.read_appended(spark, paths.sink("inventory_low"), rows.schema)


PRODUCT_GROUPS = 64  # divides the number of blocks of a table, so that a block holds one group's events


def low_stock_events(spark: SparkSession, path: str) -> tuple[sinks.BatchTable, Column, Column]:
    """The low-stock events by day and group of products, and what gives an event's day and group."""
    day = F.floor(F.unix_seconds("event_time") / _DAY)
    group = F.pmod("product_id", F.lit(PRODUCT_GROUPS))
    return sinks.BatchTable(spark, path, alerts.ALERT_SCHEMA, day * PRODUCT_GROUPS + group), day, group


def alert_inventory_cooldown(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Low-stock alerts at most once per product per cooldown gap, kept in the alert sink.

    The sink holds every alert that fired, and so each product's last alert time.
    A run takes the events that arrived since the one before and decides only
    products that have some, from their last alert on. Events are stored by day
    and group of products, so that only such products' events since then are
    read. A batch that is replayed after a failure gives the same alerts again.
    """
    Run(spark, data_dir)
    paths = ingest_feed(spark, data_dir)
    root, name = Lake.for_source(spark, data_dir).root, f"inventory_cooldown_{gap_seconds}s"

    def decide(new: DataFrame, batch_id: int) -> None:
        session = new.sparkSession
        lake = Lake(session, root)
        fired = (lake.read_current("alerts", name) if lake.has_current("alerts", name)
                 else session.createDataFrame([], alerts.ALERT_SCHEMA))
        events, day, group = low_stock_events(session, paths.sink(f"{name}_events"))
        new = new.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
        events.add(new, batch_id)
        first_days = dict(new.groupBy(group.alias("g")).agg(F.min(day)).collect())
        if not first_days and lake.has_current("alerts", name):
            return
        low = events.rows(lambda block: block % PRODUCT_GROUPS in first_days,
                          min(first_days.values(), default=0) * PRODUCT_GROUPS)
        lake.overwrite(alerts.resume_cooldown(fired, low, new, gap_seconds), "alerts", name)

    (realtime.alert_inventory_low(event_stream(spark, paths)).writeStream.foreachBatch(decide)
     .option("checkpointLocation", paths.checkpoint(f"{name}_by_product")).trigger(availableNow=True).start().awaitTermination())
    lake = Lake(spark, root)
    if not lake.has_current("alerts", name):
        return spark.createDataFrame([], alerts.ALERT_SCHEMA)
    return lake.read_current("alerts", name)


# -- reference SQL ---------------------------------------------------------------
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?$"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN payload->>'$.{field}' END"


def _num(field: str, sql_type: str) -> str:
    return f"TRY_CAST(payload->>'$.{field}' AS {sql_type})"


_FIELDS = f"""{_text('event_time')} AS et, {_text('event_type')} AS event_type,
        {_text('correlation_id')} AS correlation_id, {_num('order_id', 'BIGINT')} AS order_id,
        {_num('product_id', 'BIGINT')} AS product_id, {_text('channel')} AS channel,
        {_num('amount', 'DOUBLE')} AS amount, {_text('country')} AS country,
        {_text('payment_type')} AS payment_type, {_text('reason')} AS reason,
        {_num('inventory_level', 'INTEGER')} AS inventory_level, {_num('threshold', 'INTEGER')} AS threshold"""
PARSED_EVENTS_SQL = f"""
SELECT msg_seq, received_ts,
  TRY_CAST(regexp_extract(et, '{_ISO}', 1) || 'T' || regexp_extract(et, '{_ISO}', 2) || '+00:00' AS TIMESTAMPTZ) AS event_time,
  event_type, correlation_id, order_id, product_id, channel, amount, country, payment_type, reason,
  inventory_level, threshold, FALSE AS malformed
FROM (SELECT msg_seq, received_ts, {_FIELDS}
      FROM (SELECT * FROM event_feed WHERE json_valid(payload)) WHERE json_type(payload) = 'OBJECT')
UNION ALL
SELECT msg_seq, received_ts, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, TRUE
FROM event_feed WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) IS DISTINCT FROM 'OBJECT'
"""
EVENT_FEED_PARSE_SQL = PARSED_EVENTS_SQL
EVENT_FEED_INGEST_SQL = f"SELECT * EXCLUDE (malformed) FROM ({PARSED_EVENTS_SQL}) WHERE NOT malformed"
_EV = f"({EVENT_FEED_INGEST_SQL})"


def _bucket(minutes: int) -> str:
    size = minutes * 60_000_000
    return f"make_timestamptz(CAST(floor(epoch_us(event_time) / {size}) * {size} AS BIGINT))"


RT_ORDERS_BY_CHANNEL_SQL = f"""
SELECT {_bucket(5)} AS bucket_start, channel, count(*) AS orders FROM {_EV}
WHERE event_type = 'OrderCreated' AND event_time IS NOT NULL GROUP BY ALL"""
RT_REVENUE_BY_COUNTRY_SQL = f"""
SELECT {_bucket(5)} AS bucket_start, country, sum(amount) AS revenue, count(*) AS orders FROM {_EV}
WHERE event_type = 'OrderCreated' AND event_time IS NOT NULL GROUP BY ALL"""
RT_PAYMENT_METHODS_SQL = f"""
SELECT {_bucket(5)} AS bucket_start, payment_type, count(*) AS failures, sum(amount) AS amount FROM {_EV}
WHERE event_type = 'PaymentFailed' AND event_time IS NOT NULL GROUP BY ALL"""
RT_KPI_TABLE_SQL = f"""
WITH e AS (SELECT * FROM {_EV} WHERE event_type IN ('OrderCreated', 'PaymentFailed', 'InventoryLow') AND event_time IS NOT NULL),
w AS (SELECT e.*, {_bucket(5)} - INTERVAL (k * 5) MINUTE AS window_start FROM e, range(0, 3) t(k))
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
  count(*) FILTER (WHERE event_type = 'OrderCreated') AS orders,
  coalesce(sum(amount) FILTER (WHERE event_type = 'OrderCreated'), 0.0) AS revenue,
  count(*) FILTER (WHERE event_type = 'PaymentFailed') AS payment_failures,
  count(*) FILTER (WHERE event_type = 'InventoryLow') AS inventory_low
FROM w GROUP BY window_start"""
RT_CUSTOMER_ACTIVITY_SQL = f"""WITH {STAR_CTES}
SELECT {_bucket(60)} AS bucket_start, o.customer_id,
  count(*) FILTER (WHERE event_type = 'OrderCreated') AS order_events,
  count(*) FILTER (WHERE event_type = 'PaymentFailed') AS failed_events,
  coalesce(sum(amount) FILTER (WHERE event_type = 'OrderCreated'), 0.0) AS order_amount
FROM {_EV} e JOIN clean_orders o ON e.order_id = o.order_id
WHERE e.event_type IN ('OrderCreated', 'PaymentFailed') AND e.event_time IS NOT NULL GROUP BY ALL"""
RT_TOP_SELLERS_SQL = f"""WITH {STAR_CTES},
o AS (SELECT DISTINCT {_bucket(60)} AS bucket_start, order_id FROM {_EV}
      WHERE event_type = 'OrderCreated' AND event_time IS NOT NULL AND order_id IS NOT NULL),
u AS (SELECT o.bucket_start, i.product_id, sum(i.quantity) AS units FROM o JOIN clean_items i USING (order_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY units DESC, product_id) AS position FROM u)
SELECT bucket_start, CAST(position AS INTEGER) AS position, product_id, CAST(units AS BIGINT) AS units FROM r WHERE position <= 5"""
RT_KPI_SNAPSHOT_SQL = f"""
WITH e AS (SELECT * FROM {_EV} WHERE event_time IS NOT NULL), a AS (SELECT max(event_time) AS as_of FROM e),
x AS (SELECT e.*, a.as_of, e.event_time > a.as_of - INTERVAL 5 MINUTE AS in5 FROM e, a
      WHERE e.event_time > a.as_of - INTERVAL 15 MINUTE AND e.event_time <= a.as_of)
SELECT (SELECT as_of FROM a) AS as_of,
  count(*) FILTER (WHERE event_type = 'OrderCreated' AND in5) AS orders_5m,
  coalesce(sum(amount) FILTER (WHERE event_type = 'OrderCreated' AND in5), 0.0) AS revenue_5m,
  CASE WHEN count(*) FILTER (WHERE event_type = 'OrderCreated') = 0 THEN 0.0
       ELSE coalesce(sum(amount) FILTER (WHERE event_type = 'OrderCreated'), 0.0) / count(*) FILTER (WHERE event_type = 'OrderCreated') END AS aov_15m,
  count(*) FILTER (WHERE event_type = 'PaymentFailed') AS payment_failures_15m,
  count(*) FILTER (WHERE event_type = 'InventoryLow') AS inventory_low_15m,
  CASE WHEN count(*) FILTER (WHERE event_type = 'OrderCreated') = 0 THEN NULL
       ELSE greatest(0.0, 1 - count(*) FILTER (WHERE event_type = 'PaymentFailed') / count(*) FILTER (WHERE event_type = 'OrderCreated')) END AS payment_success_rate_15m
FROM x"""
RT_RECENT_RETURNS_SQL = f"""WITH {STAR_CTES}, a AS (SELECT max(return_ts) AS as_of FROM clean_returns)
SELECT (SELECT as_of FROM a) AS as_of, count(r.return_id) AS returns, coalesce(sum(r.refund_amount), 0) AS refund_amount
FROM clean_returns r, a WHERE r.return_ts > a.as_of - INTERVAL 24 HOUR AND r.return_ts <= a.as_of"""
RT_ANOMALIES_SQL = f"""
WITH c AS (SELECT CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) AS b, count(*) AS n FROM {_EV}
           WHERE event_type = 'OrderCreated' AND event_time IS NOT NULL GROUP BY 1),
g AS (SELECT b FROM range((SELECT min(b) FROM c), (SELECT max(b) FROM c) + 1) t(b)),
f AS (SELECT g.b, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (b)),
s AS (SELECT b, n, count(*) OVER w AS m, avg(n) OVER w AS trailing_mean, stddev_pop(n) OVER w AS trailing_std
      FROM f WINDOW w AS (ORDER BY b ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT make_timestamptz(b * 300000000) AS bucket_start, n AS order_count, trailing_mean, trailing_std FROM s
WHERE m = 12 AND (CASE WHEN trailing_std = 0 THEN abs(n - trailing_mean) > 0 ELSE abs(n - trailing_mean) > 3 * trailing_std END)"""
ALERT_INVENTORY_LOW_SQL = f"""
SELECT msg_seq, event_time, product_id, inventory_level, threshold FROM {_EV}
WHERE event_type = 'InventoryLow' AND inventory_level IS NOT NULL AND threshold IS NOT NULL AND inventory_level <= threshold"""
ALERT_INVENTORY_COOLDOWN_SQL = f"""
WITH RECURSIVE q AS (SELECT * FROM ({ALERT_INVENTORY_LOW_SQL}) WHERE event_time IS NOT NULL AND product_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, msg_seq) AS rn FROM q),
fired AS (
  SELECT msg_seq, event_time, product_id, inventory_level, threshold FROM r WHERE rn = 1
  UNION ALL
  SELECT n.msg_seq, n.event_time, n.product_id, n.inventory_level, n.threshold
  FROM fired f, LATERAL (SELECT * FROM q WHERE q.product_id = f.product_id AND q.event_time >= f.event_time + INTERVAL 10 MINUTE
                         ORDER BY q.event_time, q.msg_seq LIMIT 1) n)
SELECT * FROM fired"""


def _spike_sql(event_type: str, minutes: int, threshold: int) -> str:
    return f"""
WITH e AS (SELECT * FROM {_EV} WHERE event_type = '{event_type}' AND event_time IS NOT NULL),
w AS (SELECT e.*, date_trunc('minute', event_time) - INTERVAL (k) MINUTE AS window_start FROM e, range(0, {minutes}) t(k)),
h AS (SELECT window_start, count(*) AS n FROM w GROUP BY 1 HAVING count(*) >= {threshold})"""


ALERT_PAYMENT_SPIKE_SQL = _spike_sql("PaymentFailed", 15, 25) + """
SELECT h.window_start, h.window_start + INTERVAL 15 MINUTE AS window_end, h.n AS failures,
  coalesce((SELECT list(reason ORDER BY reason) FROM (SELECT DISTINCT reason FROM w WHERE w.window_start = h.window_start AND reason IS NOT NULL ORDER BY reason LIMIT 3)), []) AS sample_reasons
FROM h"""
ALERT_ORDER_SPIKE_SQL = _spike_sql("OrderCreated", 5, 500) + """
SELECT h.window_start, h.window_start + INTERVAL 5 MINUTE AS window_end, h.n AS orders,
  (SELECT channel FROM w WHERE w.window_start = h.window_start AND channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS top_channel,
  (SELECT country FROM w WHERE w.window_start = h.window_start AND country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 1) AS top_country
FROM h"""
_PEAK = f"({PARSED_EVENTS_SQL.replace('event_feed', 'peak_feed')})"
ALERT_ORDER_SPIKE_BY_CHANNEL_SQL = f"""
WITH w AS (SELECT date_trunc('minute', event_time) - INTERVAL (k) MINUTE AS window_start, channel, country FROM {_PEAK}, range(0, 5) t(k)
           WHERE event_type = 'OrderCreated' AND event_time IS NOT NULL),
c AS (SELECT window_start, channel, country, count(*) AS n FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, channel, CAST(sum(n) AS BIGINT) AS orders,
  (SELECT count(*) FROM w WHERE w.window_start = c.window_start) AS all_orders,
  first(country ORDER BY n DESC, country) FILTER (WHERE country IS NOT NULL) AS top_country
FROM c GROUP BY window_start, channel HAVING sum(n) >= 200"""
