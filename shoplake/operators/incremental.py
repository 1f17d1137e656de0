"""Keeping facts current: which stored rows a load affects, and how they change.

Silver and fact tables are kept as logs. Each load adds only the rows that it
brought or changed; the table is the latest row of each key. A fact row is
affected by a load that brings its own source row or the parent that it takes
columns from.

Logs are stored in buckets of their key. Keys dealt to as many buckets meet the
stored rows where these lie, so a load shuffles its own rows but not the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def silver_part(rows: DataFrame, clean: Callable[..., DataFrame], key: str, buckets: int, *args) -> DataFrame:
    """What the silver step ``clean`` makes of a load's rows, dealt to buckets by key.

    Rows without a key stay spread out, as they would all share a bucket.
    """
    keyed = rows.filter(F.col(key).isNotNull()).repartition(buckets, key)
    return clean(keyed, *args, keep_null_keys=False).unionByName(clean(rows.filter(F.col(key).isNull()), *args))


def dealt_keys(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """The distinct non-null keys of some rows, dealt to buckets."""
    return rows.select(key).filter(F.col(key).isNotNull()).repartition(buckets, key).distinct()


def latest_of_log(log: DataFrame, key: str) -> DataFrame:
    """The row of each non-null key from the latest load that has one."""
    rest = [c for c in log.columns if c != "load"]
    last = log.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct("load", *rest)).alias("_row"))
    return last.select(*[F.col(f"_row.{c}").alias(c) for c in log.columns])


def rows_of_keys(log: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The log's rows for some dealt keys; only the keys are held in memory, the log isn't sorted."""
    return log.join(keys.hint("shuffle_hash"), key, "left_semi")


def affected_keys(links: DataFrame, part: DataFrame, key: str, parent: str, parents: DataFrame, buckets: int) -> DataFrame:
    """Keys that a load brings in ``part``, and keys that ``links`` ties to a ``parent`` that it brings."""
    tied = rows_of_keys(links, parent, dealt_keys(parents, parent, buckets))
    return dealt_keys(part.select(key).unionByName(tied.select(key)), key, buckets)


def current_rows(log: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The table's rows for some dealt keys."""
    return latest_of_log(rows_of_keys(log, key, keys), key)


def fact_changes(old: DataFrame, new: DataFrame, key: str, amount: str) -> DataFrame:
    """What turns the ``old`` rows of some keys into the ``new`` ones.

    One row per key that was added, changed or removed (null equals null),
    with the new columns (null if removed) and ``old_amount``. Equal rows give none.
    """
    columns = new.columns
    before = old.select(F.col(key), F.struct(*columns).alias("_old"))
    after = new.select(F.col(key), F.struct(*columns).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (before.join(after, key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(F.col(key), *[F.col(f"_new.{c}").alias(c) for c in columns if c != key],
                    change.alias("change"), F.col(f"_old.{amount}").alias("old_amount")))


def change_counts(changes: DataFrame, fact: str, amount: str) -> DataFrame:
    """One row: keys added, changed and removed by a load, and by how much the fact's amount moved."""
    def rows(kind: str) -> F.Column:
        return F.count_if(F.col("change") == kind).alias(f"rows_{kind}")

    money = F.coalesce(F.col(amount), F.lit(0)) - F.coalesce("old_amount", F.lit(0))
    return changes.agg(rows("added"), rows("changed"), rows("removed"),
                       F.coalesce(F.sum(money), F.lit(0)).cast("decimal(28,2)").alias("moved")).withColumn("fact_name", F.lit(fact))
