"""Live KPIs and alerts over the event table.

The bucketed aggregations are plain DataFrame functions: the same code runs
on the event table read as a batch and on it read as a stream (see
:mod:`shoplake.streaming`). Snapshot KPIs take an ``as_of`` instant so that
replays give the same answer.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit

ORDER, FAILED, LOW = "OrderCreated", "PaymentFailed", "InventoryLow"


def _typed(events: DataFrame, *types: str) -> DataFrame:
    return events.filter(F.col("event_type").isin(*types) & F.col("event_time").isNotNull())


def orders_by_channel(events: DataFrame, bucket: str = "5 minutes") -> DataFrame:
    """Order events per fixed bucket (aligned to the epoch) and channel."""
    return (_typed(events, ORDER).groupBy(F.window("event_time", bucket).alias("w"), "channel")
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("bucket_start"), "channel", "orders"))


def revenue_by_country(events: DataFrame, bucket: str = "5 minutes") -> DataFrame:
    """Revenue and order events per fixed bucket and country."""
    return (_typed(events, ORDER).groupBy(F.window("event_time", bucket).alias("w"), "country")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("bucket_start"), "country", "revenue", "orders"))


def payment_methods(events: DataFrame, bucket: str = "5 minutes") -> DataFrame:
    """Payment failures and their amount per fixed bucket and payment type."""
    return (_typed(events, FAILED).groupBy(F.window("event_time", bucket).alias("w"), "payment_type")
            .agg(F.count(F.lit(1)).alias("failures"), F.sum("amount").alias("amount"))
            .select(F.col("w.start").alias("bucket_start"), "payment_type", "failures", "amount"))


def kpi_windows(events: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """KPIs over sliding windows: orders, revenue, failures, low-stock events."""
    t = F.col("event_type")
    return (_typed(events, ORDER, FAILED, LOW)
            .groupBy(F.window("event_time", length, slide).alias("w"))
            .agg(F.count_if(t == ORDER).alias("orders"),
                 F.coalesce(F.sum(F.when(t == ORDER, F.col("amount"))), F.lit(0.0)).alias("revenue"),
                 F.count_if(t == FAILED).alias("payment_failures"),
                 F.count_if(t == LOW).alias("inventory_low"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "revenue", "payment_failures", "inventory_low"))


def order_activity(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Order and failed-payment events per fixed bucket and the order they name."""
    t = F.col("event_type")
    return (_typed(events, ORDER, FAILED).filter(F.col("order_id").isNotNull())
            .groupBy(F.window("event_time", bucket).alias("w"), "order_id")
            .agg(F.count_if(t == ORDER).alias("order_events"),
                 F.count_if(t == FAILED).alias("failed_events"),
                 F.coalesce(F.sum(F.when(t == ORDER, F.col("amount"))), F.lit(0.0))
                 .alias("order_amount"))
            .select(F.col("w.start").alias("bucket_start"), "order_id", "order_events",
                    "failed_events", "order_amount"))


def customer_activity(activity: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """``order_activity`` per customer, attributed through the clean orders.

    Orders can land after their events. They are therefore joined to what the
    stream has counted so far, not to each event as it passes.
    """
    owners = clean_orders.select("order_id", "customer_id")
    return (activity.join(owners, "order_id").groupBy("bucket_start", "customer_id")
            .agg(*[F.sum(c).alias(c) for c in ("order_events", "failed_events", "order_amount")]))


def distinct_orders_approx(events: DataFrame, bucket: str = "5 minutes", rsd: float = 0.0065) -> DataFrame:
    """Approximate distinct orders (HyperLogLog++) and exact events per bucket."""
    return (_typed(events, ORDER).filter(F.col("order_id").isNotNull())
            .groupBy(F.window("event_time", bucket).alias("w"))
            .agg(F.approx_count_distinct("order_id", rsd).alias("distinct_orders"),
                 F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("bucket_start"),
                    F.col("distinct_orders").cast("long").alias("distinct_orders"), "events"))


def seller_units(activity: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Units per bucket and product of the orders in ``order_activity``; an order
    counts once per bucket however often it is redelivered, with the lines that
    have landed for it by now."""
    lines = clean_items.select("order_id", "product_id", "quantity")
    return (activity.filter(F.col("order_events") > 0).select("bucket_start", "order_id")
            .join(lines, "order_id").groupBy("bucket_start", "product_id")
            .agg(F.sum("quantity").alias("units")))


def top_sellers(units: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the most units per bucket, ties by product id."""
    w = Window.partitionBy("bucket_start").orderBy(F.col("units").desc(), F.col("product_id"))
    return (units.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("bucket_start", F.col("position").cast("int"), "product_id",
                    F.col("units").cast("long")))


def _in_window(col: str, as_of: datetime, window: timedelta) -> Column:
    """``as_of - window < col <= as_of`` with literal bounds (pushed to the scan)."""
    return (F.col(col) > ts_lit(as_of - window)) & (F.col(col) <= ts_lit(as_of))


def newest(df: DataFrame, col: str) -> datetime | None:
    """Greatest value of a timestamp column, as an aware UTC datetime (one scalar)."""
    micros = df.agg(F.unix_micros(F.max(col))).first()[0]
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def kpi_snapshot(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Dashboard KPIs at one instant, as exactly one row.

    Orders and revenue over 5 minutes; AOV, failures, low-stock events and
    payment success (1 - failures / orders, floored at 0) over 15. Without
    ``as_of`` the instant is the newest event time in the table (now, for an
    empty table).
    """
    as_of = as_of or newest(events, "event_time") or datetime.now(timezone.utc)
    t = F.col("event_type")
    in5 = _in_window("event_time", as_of, timedelta(minutes=5))
    recent = events.filter(_in_window("event_time", as_of, timedelta(minutes=15)))
    agg = recent.agg(
        F.count_if((t == ORDER) & in5).alias("orders_5m"),
        F.coalesce(F.sum(F.when((t == ORDER) & in5, F.col("amount"))), F.lit(0.0)).alias("revenue_5m"),
        F.count_if(t == ORDER).alias("orders_15m"),
        F.coalesce(F.sum(F.when(t == ORDER, F.col("amount"))), F.lit(0.0)).alias("revenue_15m"),
        F.count_if(t == FAILED).alias("payment_failures_15m"),
        F.count_if(t == LOW).alias("inventory_low_15m"))
    orders15 = F.col("orders_15m")
    return agg.select(
        ts_lit(as_of).alias("as_of"), "orders_5m", "revenue_5m",
        F.when(orders15 == 0, F.lit(0.0)).otherwise(F.col("revenue_15m") / orders15).alias("aov_15m"),
        "payment_failures_15m", "inventory_low_15m",
        F.when(orders15 == 0, F.lit(None).cast("double")).otherwise(
            F.greatest(F.lit(0.0), 1 - F.col("payment_failures_15m") / orders15))
        .alias("payment_success_rate_15m"))


def recent_returns(clean_returns: DataFrame, as_of: datetime | None = None,
                   window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Returns and refunds with ``as_of - w < return_ts <= as_of``, one row.
    Without ``as_of`` the instant is the newest return time."""
    as_of = as_of or newest(clean_returns, "return_ts") or datetime.now(timezone.utc)
    hits = clean_returns.filter(_in_window("return_ts", as_of, window)).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("r"))
    return hits.select(ts_lit(as_of).alias("as_of"), "returns",
                       F.coalesce(F.col("r"), F.lit(0)).cast("decimal(28,2)").alias("refund_amount"))


def anomalies(events: DataFrame, bucket_minutes: int = 5, m: int = 12, k: float = 3.0) -> DataFrame:
    """5-minute buckets whose order count is more than k population standard
    deviations from the mean of the m buckets before it (empty buckets are 0).

    A bucket can only stand out if it or one of the m before it has an order.
    Each bucket with orders therefore sends its count to itself and to the m
    after it, where sums give the mean and the deviation; empty buckets add
    nothing to either, so the time line between the events is never built.
    """
    size = bucket_minutes * 60_000_000
    counts = (_typed(events, ORDER)
              .groupBy((F.floor(F.unix_micros("event_time") / size) * size).cast("long").alias("b"))
              .agg(F.count(F.lit(1)).alias("n")))
    span = counts.agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    own = F.col("ahead") == 0
    before = F.when(~own, F.col("n"))
    near = (counts.select("b", "n", F.explode(F.expr(f"sequence(0L, {m}L)")).alias("ahead"))
            .groupBy((F.col("b") + F.col("ahead") * F.lit(size)).alias("b"))
            .agg(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("order_count"),
                 F.coalesce(F.sum(before), F.lit(0)).alias("s1"),
                 F.coalesce(F.sum(before * before), F.lit(0)).alias("s2")))
    scored = (near.crossJoin(F.broadcast(span))
              .filter((F.col("b") >= F.col("lo") + m * size) & (F.col("b") <= F.col("hi")))
              .withColumn("trailing_mean", F.col("s1") / m)
              .withColumn("trailing_std", F.sqrt((m * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")) / m))
    far = F.abs(F.col("order_count") - F.col("trailing_mean")) > F.lit(k) * F.col("trailing_std")
    return scored.filter(far).select(F.timestamp_micros("b").alias("bucket_start"), "order_count",
                                     "trailing_mean", "trailing_std")


def spike_windows(events: DataFrame, event_type: str, length: str, threshold: int) -> DataFrame:
    """Sliding windows of ``length`` starting on every whole minute that hold
    at least ``threshold`` events of one type, with their count."""
    return (_typed(events, event_type)
            .groupBy(F.window("event_time", length, "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= threshold))


def alert_payment_spike(events: DataFrame, window: str = "15 minutes", threshold: int = 25) -> DataFrame:
    """Windows with at least ``threshold`` payment failures, with up to three
    distinct reasons (smallest first). Reasons are reduced per window and
    reason before the three are picked, so no window's events are gathered."""
    hits = spike_windows(events, FAILED, window, threshold)
    reasons = (_typed(events, FAILED).filter(F.col("reason").isNotNull())
               .groupBy(F.window("event_time", window, "1 minute").alias("w"), "reason").count()
               .join(hits.select("w"), "w", "left_semi"))
    first3 = (reasons.withColumn("_r", F.row_number().over(Window.partitionBy("w").orderBy("reason")))
              .filter(F.col("_r") <= 3).groupBy("w")
              .agg(F.array_sort(F.collect_list("reason")).alias("sample_reasons")))
    return (hits.join(first3, "w", "left")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("n").alias("failures"),
                    F.coalesce(F.col("sample_reasons"), F.array().cast("array<string>"))
                    .alias("sample_reasons")))


def _top_value(events: DataFrame, col: str, window: str, hits: DataFrame) -> DataFrame:
    counted = (_typed(events, ORDER).filter(F.col(col).isNotNull())
               .groupBy(F.window("event_time", window, "1 minute").alias("w"), col).count()
               .join(hits.select("w"), "w", "left_semi"))
    return counted.groupBy("w").agg(
        F.min_by(F.col(col), F.struct((-F.col("count")).alias("c"), F.col(col).alias("v")))
        .alias("top_" + col))


def alert_order_spike(events: DataFrame, window: str = "5 minutes", threshold: int = 500) -> DataFrame:
    """Windows with at least ``threshold`` orders, with the most frequent
    channel and country (ties to the smallest value)."""
    hits = spike_windows(events, ORDER, window, threshold)
    return (hits.join(_top_value(events, "channel", window, hits), "w", "left")
            .join(_top_value(events, "country", window, hits), "w", "left")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("n").alias("orders"), "top_channel", "top_country"))


def alert_inventory_low(events: DataFrame) -> DataFrame:
    """Every low-stock event at or below its threshold (redeliveries fire again)."""
    lvl, thr = F.col("inventory_level"), F.col("threshold")
    return (events.filter((F.col("event_type") == LOW) & lvl.isNotNull() & thr.isNotNull()
                          & (lvl <= thr))
            .select("msg_seq", "event_time", "product_id", "inventory_level", "threshold"))


def minute_orders(events: DataFrame) -> DataFrame:
    """Order events per minute, channel and country; redeliveries count."""
    return (_typed(events, ORDER).groupBy(F.date_trunc("minute", "event_time").alias("minute"), "channel", "country")
            .agg(F.count(F.lit(1)).alias("orders")))


def channel_spikes(changed: DataFrame, minutes: DataFrame, length: int = 5, threshold: int = 200) -> DataFrame:
    """Windows of ``length`` minutes in which one channel has at least ``threshold`` orders.

    Only windows that hold a minute of ``changed`` are looked at; all of their
    counts come from ``minutes``, so that late events correct earlier alerts.
    A missing channel is one of its own.
    """
    def in_windows(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.col("minute") - F.expr(f"INTERVAL {length - 1} MINUTES")
        return rows.select(F.explode(F.sequence(first, F.col("minute"), F.expr("INTERVAL 1 MINUTE"))).alias("window_start"), *columns)

    counts = (in_windows(minutes, "channel", "country", "orders")
              .join(in_windows(changed).distinct(), "window_start", "left_semi")
              .groupBy("window_start", "channel", "country").agg(F.sum("orders").alias("orders")))
    top = F.min_by(F.col("country"), F.when(F.col("country").isNotNull(), F.struct(-F.col("orders"), F.col("country"))))
    channels = counts.groupBy("window_start", "channel").agg(F.sum("orders").alias("orders"), top.alias("top_country"))
    everyone = channels.groupBy("window_start").agg(F.sum("orders").alias("all_orders"))
    return (channels.filter(F.col("orders") >= threshold).join(everyone, "window_start")
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {length} MINUTES")).alias("window_end"),
                    "channel", "orders", "all_orders", "top_country"))
