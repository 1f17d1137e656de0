"""Customer history: a rebuilt snapshot table and a real type 2 history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import attr_hash, ts_lit
from shoplake.operators.silver import clean_customer_columns

HISTORY_COLUMNS = ["customer_id", "country", "segment", "attr_hash",
                   "effective_start_ts", "effective_end_ts", "is_current"]


def customer_history_rebuild(silver_customers: DataFrame, run_ts: datetime) -> DataFrame:
    """One open, current version per customer, started at ``run_ts``.

    This is the snapshot form: each run replaces the table, so no earlier
    versions survive. ``customer_history_changes`` keeps real history.
    """
    run = ts_lit(run_ts)
    return silver_customers.select(
        "customer_id",
        F.col("country_clean").alias("country"),
        F.col("segment_clean").alias("segment"),
        attr_hash("country_clean", "segment_clean").alias("attr_hash"),
        run.alias("effective_start_ts"),
        F.lit(None).cast("timestamp").alias("effective_end_ts"),
        F.lit(True).alias("is_current"),
        run.alias("silver_ingest_ts"),
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """Every captured customer state once, cleaned and hashed."""
    cleaned = clean_customer_columns(
        customers.select("customer_id", "country", "segment", "modified_ts").dropDuplicates())
    return cleaned.select(
        "customer_id",
        F.col("country_clean").alias("country"),
        F.col("segment_clean").alias("segment"),
        attr_hash("country_clean", "segment_clean").alias("attr_hash"),
        F.col("modified_ts").alias("state_ts"),
    )


def _version_starts(states: DataFrame) -> DataFrame:
    """States that open a version: a customer's first state and every state
    whose hash differs from the previous state's.

    Several states of one customer at the same instant are first reduced to
    one (greatest hash), so the order is total.
    """
    per_instant = (states.groupBy("customer_id", "state_ts")
                   .agg(F.max(F.struct("attr_hash", "country", "segment")).alias("_v"))
                   .select("customer_id", "state_ts", "_v.*"))
    in_order = Window.partitionBy("customer_id").orderBy("state_ts")
    before = F.lag("attr_hash").over(in_order)
    return (per_instant.withColumn("_before", before)
            .filter(F.col("_before").isNull() | (F.col("_before") != F.col("attr_hash"))).drop("_before"))


def versions_from_states(states: DataFrame) -> DataFrame:
    """Collapse states into versions; each ends where the customer's next one starts."""
    in_order = Window.partitionBy("customer_id").orderBy("state_ts")
    return (_version_starts(states).withColumn("effective_end_ts", F.lead("state_ts").over(in_order))
            .withColumn("effective_start_ts", F.col("state_ts"))
            .withColumn("is_current", F.col("effective_end_ts").isNull()).select(*HISTORY_COLUMNS))


def current_versions(customers: DataFrame) -> DataFrame:
    """The current version of each customer without building the whole history:
    the last version start (a grouped max, reduced map-side)."""
    last = (_version_starts(customer_states(customers)).groupBy("customer_id")
            .agg(F.max(F.struct("state_ts", "country", "segment")).alias("_v")))
    return last.select(
        "customer_id", F.col("_v.country").alias("country"), F.col("_v.segment").alias("segment"),
        F.col("_v.state_ts").alias("effective_start_ts"),
        F.lit(None).cast("timestamp").alias("effective_end_ts"), F.lit(True).alias("is_current"))


def customer_history_changes(customers: DataFrame) -> DataFrame:
    """Type 2 history: a new version each time country or segment changes.

    A version starts at a customer's first state and at every state whose hash
    differs from the previous state's; it ends where the next one starts.
    """
    return versions_from_states(customer_states(customers))


def merge_states(stored: DataFrame, new_customers: DataFrame) -> DataFrame:
    """All distinct customer states captured so far.

    Versions depend on every state, not only on those that opened one: a state
    that arrives late can split a version in two. States are therefore kept,
    and the history is derived from them, so that batches can come in any order
    and come again.
    """
    return stored.unionByName(customer_states(new_customers)).distinct()


def customers_current(history: DataFrame) -> DataFrame:
    """Current versions, as published to the customer dimension."""
    return history.filter(F.col("is_current")).select(
        "customer_id", "country", "segment", "effective_start_ts",
        F.lit(None).cast("timestamp").alias("effective_end_ts"),
        F.lit(True).alias("is_current"))


def current_version_duplicates(history: DataFrame) -> DataFrame:
    """Monitoring check: customers with more than one current version."""
    return (history.filter(F.col("is_current")).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .filter(F.col("current_rows") > 1))


def first_states(states: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's ``columns`` as first captured; states of one instant tie by their values."""
    first = states.groupBy(key).agg(F.min(F.struct("modified_ts", *columns)).alias("_s"))
    return first.select(key, *[F.col(f"_s.{c}").alias(c) for c in columns])


def known_at(rows: DataFrame, at: str, states: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with the ``columns`` that the state of their ``key`` had at the time ``at``.

    The latest state modified at or before that time counts; without one the
    columns are null. States are given the span in which they were the latest,
    so each row meets one of them and nothing has to be reduced after the join.
    """
    spans = (states.groupBy(F.col(key).alias("_key"), F.col("modified_ts").alias("_from"))
             .agg(F.max(F.struct(*columns)).alias("_s"))
             .withColumn("_until", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))))
    known = ((F.col(key) == F.col("_key")) & (F.col(at) >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))))
    return rows.join(spans, known, "left").select(*rows.columns, *[F.col(f"_s.{c}").alias(c) for c in columns])
