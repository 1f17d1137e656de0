"""Global positions (ranks, gap-free numbers) without a single-task window.

An unpartitioned window sorts everything in one task. Here Spark's range
partitioning cuts the rows into ordered ranges of about equal size, each range
is numbered by itself, and each is shifted by the rows before it, which follow
from one row count per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir

_IN_RANGE = 33  # low bits of an increasing id that count the rows of a partition


def _ranges(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` sorted over as many ranges as there are shuffle partitions, with
    each row's ``_range`` and its place ``_at`` in it, from 0.

    Spark draws the bounds from a sample, so the ranges are stored before their
    sizes are taken; otherwise sizes and rows could follow different bounds.
    """
    shared_dir(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = (df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    return stored.withColumns({"_range": F.shiftright("_id", _IN_RANGE),
                               "_at": F.col("_id").bitwiseAND(F.lit((1 << _IN_RANGE) - 1))}).drop("_id")


def _offsets(sizes: DataFrame, groups: list[str]) -> DataFrame:
    """The total ``_size`` of the ranges before each, within its group."""
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*groups, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def rank_desc(df: DataFrame, value: str, out: str = "sales_rank",
              groups: list[str] | None = None) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending: 1 + rows with a strictly greater
    value (within the same ``groups`` values, if given).

    Ties are collapsed by a grouped count first, so a value shared by many
    rows (for example a zero total) is one row in the ordering step; the
    rank is then joined back on the value. A large group spans many ranges.
    """
    groups = list(groups or [])
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = _ranges(counts, *[F.col(g) for g in groups], F.col(value).desc())
    offsets = _offsets(ordered.groupBy(*groups, "_range").agg(F.sum("_n").alias("_size")), groups)
    above = (Window.partitionBy(*groups, "_range").orderBy("_at")
             .rowsBetween(Window.unboundedPreceding, -1))
    rank = F.col("_offset") + F.coalesce(F.col("_above"), F.lit(0)) + 1
    ranks = (ordered.withColumn("_above", F.sum("_n").over(above)).join(offsets, [*groups, "_range"])
             .select(*groups, value, rank.cast("int").alias(out)))
    return df.join(ranks, [*groups, value], "inner")


def dense_row_numbers(df: DataFrame, key: str, out: str = "row_num") -> DataFrame:
    """Gap-free 1..n numbering of the distinct values of ``key``, ascending."""
    ordered = _ranges(df.select(key).filter(F.col(key).isNotNull()).distinct(), F.col(key))
    # one row per range
    offsets = F.broadcast(_offsets(ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")), []))
    return ordered.join(offsets, "_range").select(key, (F.col("_offset") + F.col("_at") + 1).alias(out))
