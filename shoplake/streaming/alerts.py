"""Low-stock alerts with a per-product cooldown.

An alert fires for a product's first qualifying event and then only for an
event at least ``gap`` after the last alert that fired; suppressed events do
not restart the gap. Deciding requires the product's events in event-time
order, so:

* the streaming job keeps, per product, the last fired time and the events
  not yet covered by the watermark (``applyInPandasWithState``), and decides
  an event only once the watermark has passed it, which makes the outcome
  independent of arrival order for events no later than the allowed
  lateness;
* the table job finds every event's successor (the first event at
  least ``gap`` later) and follows the chain from each product's first event
  by pointer doubling, so no product's events are gathered in one place. With
  new events it goes on from each product's last alert before them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplake.session import shared_dir

# The pandas functions below run in Python workers; shipping this module's
# code with them means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "msg_seq bigint, event_time timestamp, product_id bigint, inventory_level int, threshold int"
_STATE_SCHEMA = ("last_fired long, pend_t array<long>, pend_seq array<long>, "
                 "pend_level array<int>, pend_threshold array<int>")


def fire_in_order(times: np.ndarray, gap: int, last_fired: int | None) -> tuple[np.ndarray, int | None]:
    """Which of the time-sorted ``times`` fire, given the last fired time."""
    fired = np.zeros(len(times), dtype=bool)
    for i, t in enumerate(times):
        if last_fired is None or t >= last_fired + gap:
            fired[i] = True
            last_fired = int(t)
    return fired, last_fired


def _successors(ev: DataFrame, gap: int) -> DataFrame:
    """``(msg_seq, next_seq)``: each event's first same-product event at least
    ``gap`` later, in (time, msg_seq) order; null when there is none.

    The probe time t + gap lies in the gap-sized bucket right after the
    event's own. The answer is either the first event at or after the probe in
    that bucket (a window over one product's events in one bucket) or the
    first event of a later non-empty bucket (a window over the product's
    non-empty buckets, bounded by the time span, not the event count).
    """
    g = F.lit(gap)
    ev = ev.withColumn("_b", F.floor(F.col("_t") / g))
    firsts = ev.groupBy("product_id", "_b").agg(F.min(F.struct("_t", "msg_seq")).alias("_first"))
    later = Window.partitionBy("product_id").orderBy("_b")
    buckets = firsts.select(
        "product_id", "_b", F.lead("_b", 1).over(later).alias("_b1"),
        F.lead("_first", 1).over(later).alias("_f1"), F.lead("_first", 2).over(later).alias("_f2"))
    probes = ev.select("product_id", (F.col("_b") + 1).alias("_b"), (F.col("_t") + g).alias("_t"),
                       F.lit(0).alias("_kind"), F.col("msg_seq").alias("_src"),
                       F.col("msg_seq"))
    events = ev.select("product_id", "_b", "_t", F.lit(1).alias("_kind"),
                       F.lit(None).cast("long").alias("_src"), "msg_seq")
    desc = (Window.partitionBy("product_id", "_b")
            .orderBy(F.col("_t").desc(), F.col("_kind").desc(), F.col("msg_seq").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hit = F.last(F.when(F.col("_kind") == 1, F.struct("_t", "msg_seq")), ignorenulls=True).over(desc)
    in_bucket = (probes.unionByName(events).withColumn("_hit", hit)
                 .filter(F.col("_kind") == 0)
                 .select(F.col("_src").alias("msg_seq"), F.col("_hit.msg_seq").alias("_in")))
    own = ev.select("msg_seq", "product_id", "_b").join(buckets, ["product_id", "_b"], "left")
    # next non-empty bucket is the probe's own bucket: look inside it, else one further
    beyond = F.when(F.col("_b1") == F.col("_b") + 1, F.col("_f2.msg_seq")).otherwise(F.col("_f1.msg_seq"))
    return (own.join(in_bucket, "msg_seq", "left")
            .select("msg_seq", F.coalesce(F.when(F.col("_b1") == F.col("_b") + 1, F.col("_in")), beyond)
                    .alias("next_seq")))


def cooldown_chain(alerts: DataFrame, gap_seconds: int = 600, max_rounds: int = 64) -> DataFrame:
    """Whole-table cooldown over qualifying low-stock events (batch, exact).

    The alerts that fire are a product's first event and then, repeatedly, the
    successor of the last one fired. Successors are found for all events at
    once; the chain from each first event is then expanded by pointer
    doubling: after round k the fired set holds the first 2^k links and the
    jump table points 2^k links ahead. Each round is a pair of joins over the
    events, with lineage cut by a checkpoint in the shared folder, and the
    number of rounds is log2 of the longest chain. No product's events are
    gathered into one group.
    """
    shared_dir(alerts.sparkSession)
    gap = gap_seconds * 1_000_000
    ev = (alerts.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
          .withColumn("_t", F.unix_micros("event_time")))
    jump = _successors(ev, gap).checkpoint()
    fired = (ev.groupBy("product_id").agg(F.min(F.struct("_t", "msg_seq")).alias("_f"))
             .select(F.col("_f.msg_seq").alias("msg_seq")).checkpoint())
    for _ in range(max_rounds):
        # times strictly increase along the chain, so every link reached is new
        reached = (fired.join(jump, "msg_seq").filter(F.col("next_seq").isNotNull())
                   .select(F.col("next_seq").alias("msg_seq")).checkpoint())
        if reached.isEmpty():
            break
        fired = fired.unionByName(reached).checkpoint()
        ahead = jump.select(F.col("msg_seq").alias("_mid"), F.col("next_seq").alias("_far"))
        jump = (jump.join(ahead, jump["next_seq"] == ahead["_mid"], "left")
                .select("msg_seq", F.col("_far").alias("next_seq")).checkpoint())
    else:
        raise RuntimeError("cooldown chain did not converge")
    return ev.join(fired, "msg_seq", "left_semi").select(
        "msg_seq", "event_time", "product_id", "inventory_level", "threshold")


def resume_cooldown(fired: DataFrame, alerts: DataFrame, new: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """The alerts that fire once the ``new`` low-stock events have joined the others.

    ``fired`` are the alerts stored so far and ``alerts`` all qualifying events,
    the new ones included. Up to a product's first new event nothing changes, so
    its last alert before that is where deciding starts again; products without
    new events keep their alerts. Events may arrive in any order and again.
    """
    columns = ["msg_seq", "event_time", "product_id", "inventory_level", "threshold"]
    place = F.struct("event_time", "msg_seq")
    shared_dir(alerts.sparkSession)
    since = (new.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.min(place).alias("_since")).checkpoint())
    kept = (fired.join(since, "product_id", "left")
            .filter(F.col("_since").isNull() | (place < F.col("_since"))))
    last = (kept.filter(F.col("_since").isNotNull()).groupBy("product_id")
            .agg(F.max_by(F.struct(*columns), place).alias("_last")).select("_last.*"))
    again = alerts.join(since, "product_id").filter(place >= F.col("_since")).select(*columns)
    # the chain reads its events many times
    undecided = last.unionByName(again).checkpoint()
    return (kept.select(*columns).unionByName(cooldown_chain(undecided, gap_seconds))
            .dropDuplicates(["msg_seq"]))


def cooldown_stream(alerts: DataFrame, gap_seconds: int = 600, lateness: str = "6 hours") -> DataFrame:
    """Streaming cooldown: keyed state per product, decisions at the watermark."""
    gap = gap_seconds * 1_000_000
    cols = ["msg_seq", "event_time", "product_id", "inventory_level", "threshold"]
    ev = (alerts.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
          .select(*cols, F.unix_micros("event_time").alias("_t"))
          .withWatermark("event_time", lateness))

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (product_id,) = key
        last, t, seq, lvl, thr = (state.get if state.exists else (None, [], [], [], []))
        t, seq, lvl, thr = list(t), list(seq), list(lvl), list(thr)
        for pdf in batches:
            t += pdf["_t"].tolist()
            seq += pdf["msg_seq"].tolist()
            lvl += pdf["inventory_level"].tolist()
            thr += pdf["threshold"].tolist()
        order = sorted(range(len(t)), key=lambda i: (t[i], seq[i]))
        t, seq, lvl, thr = ([t[i] for i in order], [seq[i] for i in order],
                            [lvl[i] for i in order], [thr[i] for i in order])
        watermark = state.getCurrentWatermarkMs() * 1000
        ready = sum(1 for x in t if x <= watermark)
        fired, last = fire_in_order(np.array(t[:ready], dtype=np.int64), gap, last)
        out = pd.DataFrame({
            "msg_seq": [s for s, f in zip(seq[:ready], fired) if f],
            "event_time": pd.to_datetime([x for x, f in zip(t[:ready], fired) if f], unit="us", utc=True),
            "product_id": [product_id] * int(fired.sum()),
            "inventory_level": [v for v, f in zip(lvl[:ready], fired) if f],
            "threshold": [v for v, f in zip(thr[:ready], fired) if f],
        })
        rest = slice(ready, None)
        state.update((last, t[rest], seq[rest], lvl[rest], thr[rest]))
        if len(t[rest]):
            state.setTimeoutTimestamp(max(t[ready] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield out

    return ev.groupBy("product_id").applyInPandasWithState(
        step, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
