"""Choosing one state per key from change-capture extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str = "modified_ts",
                   keep_null_keys: bool = True) -> DataFrame:
    """Latest state of each non-null key.

    The winner has the greatest ``order_col``; rows tied on it are ordered by
    the remaining columns in column order, nulls lowest, so the choice is
    repeatable. Implemented as ``max(struct(...))`` per key: a grouped
    aggregate with a map-side partial step, so a hot key is reduced in every
    input task before the shuffle and never gathered as a whole group.

    Rows whose key is null cannot be told apart by key; with
    ``keep_null_keys`` they are kept, exact copies once.
    """
    cols = df.columns
    rest = [c for c in cols if c != order_col]
    keyed = (df.filter(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.max(F.struct(order_col, *rest)).alias("_s"))
             .select(*[F.col("_s." + c).alias(c) for c in cols]))
    if not keep_null_keys:
        return keyed
    return keyed.unionByName(df.filter(F.col(key).isNull()).dropDuplicates())


def latest_values(df: DataFrame, key: str, columns: list[str], order_col: str = "modified_ts") -> DataFrame:
    """``key`` and ``columns`` of each non-null key's latest state, as ``latest_per_key`` chooses it.

    Columns after the last wanted one can't change which values win a tie, so
    they are neither read nor sorted.
    """
    rest = [c for c in df.columns if c != order_col]
    needed = rest[:max(rest.index(c) for c in columns) + 1]
    named = list(dict.fromkeys([*needed, key]))
    return latest_per_key(df.select(order_col, *named), key, order_col, keep_null_keys=False).select(key, *columns)


def tag_quarantine(df: DataFrame, bad: Column) -> DataFrame:
    """Add the boolean ``quarantined`` column from a rule expression.

    A rule that evaluates to null (unknown) counts as broken.
    """
    return df.withColumn("quarantined", F.coalesce(bad, F.lit(True)))
