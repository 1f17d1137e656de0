"""Bronze ingest: lineage, watermarks, key upserts and source defaults.

A load watermark is the highest ``modified_ts`` landed per table (a control
value, not a streaming watermark). Incremental loads read past it at full
microsecond precision, upsert by key and then advance it from the landed
batch, never backwards, so a rerun or a restart reads nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators.dedup import latest_per_key

WATERMARK_SCHEMA = "table_name string, last_modified_ts timestamp, updated_at timestamp"
INITIAL_WATERMARK = datetime(1900, 1, 1)
LINEAGE = ("bronze_ingest_ts", "bronze_run_id", "bronze_source")

# Defaults the operational database applies to omitted columns.
SOURCE_DEFAULTS = {
    "customers": {"status": ("Active", "string")},
    "inventory": {"currency": ("USD", "string"), "reorder_level": (10, "int"),
                  "status": ("Active", "string"), "unit_price": ("0.00", "decimal(18,2)"),
                  "current_qty": (0, "int")},
    "shop_orders": {"currency": ("USD", "string"), "subtotal_amount": ("0.00", "decimal(18,2)"),
                    "tax_amount": ("0.00", "decimal(18,2)"),
                    "shipping_amount": ("0.00", "decimal(18,2)"),
                    "total_amount": ("0.00", "decimal(18,2)")},
    "order_items": {"quantity": (1, "int")},
}


def with_lineage(df: DataFrame, run_ts: datetime, run_id: str, source: str) -> DataFrame:
    """Add ``bronze_ingest_ts``, ``bronze_run_id`` and ``bronze_source``."""
    return df.withColumns({"bronze_ingest_ts": ts_lit(run_ts),
                           "bronze_run_id": F.lit(run_id),
                           "bronze_source": F.lit(source)})


def bronze_batch(rows: DataFrame, key: str, run_ts: datetime, run_id: str, source: str) -> DataFrame:
    """Latest state per key (null-key rows kept, copies once) with lineage."""
    return with_lineage(latest_per_key(rows, key), run_ts, run_id, source)


def scan_incremental(rows: DataFrame, since: datetime | None, until: datetime | None = None) -> DataFrame:
    """Rows with ``since < modified_ts <= until``; no watermark means 1900-01-01."""
    cond = F.col("modified_ts") > ts_lit(since or INITIAL_WATERMARK)
    if until is not None:
        cond = cond & (F.col("modified_ts") <= ts_lit(until))
    return rows.filter(cond)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Matched keys take every batch value (nulls included), new keys are
    inserted, nothing is deleted. Columns only the batch has are added and are
    null on older rows; columns only the target has keep the target's values
    on matched keys. Rows with a null key are appended once: a row already
    present (same source values) is not added again, so reapplying a batch
    changes nothing.
    """
    keys = batch.filter(F.col(key).isNotNull()).select(key).distinct()
    kept = target.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
    columns = target.columns + [c for c in batch.columns if c not in target.columns]
    incoming = batch.filter(F.col(key).isNotNull())
    target_only = [c for c in target.columns if c not in batch.columns]
    if target_only:
        incoming = incoming.join(target.filter(F.col(key).isNotNull()).select(key, *target_only),
                                 key, "left")
    keyed = kept.unionByName(incoming, allowMissingColumns=True)
    nulls = (target.filter(F.col(key).isNull())
             .unionByName(batch.filter(F.col(key).isNull()), allowMissingColumns=True))
    nulls = nulls.dropDuplicates([c for c in columns if c not in LINEAGE])
    return keyed.unionByName(nulls).select(*columns)


def without_known_unkeyed(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``batch`` without those null-key rows that ``target`` has already (same source values)."""
    new, old = batch.filter(F.col(key).isNull()), target.filter(F.col(key).isNull())
    values = [c for c in batch.columns if c not in LINEAGE and c != key]
    old = old.select(*[F.col(c).alias(f"_{c}") for c in values])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]
    return batch.filter(F.col(key).isNotNull()).unionByName(new.join(old, same, "left_anti"))


def initial_watermarks(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One control row per table at 1900-01-01 with no update time."""
    return spark.createDataFrame([(t, INITIAL_WATERMARK, None) for t in tables], WATERMARK_SCHEMA)



def apply_defaults(df: DataFrame, defaults: dict[str, tuple]) -> DataFrame:
    """Fill absent columns with their defaults; present columns (nulls
    included) are left as they are."""
    missing = {c: F.lit(v).cast(t) for c, (v, t) in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


# Tables in reset order: children before their parents.
RESET_ORDER = ["product_returns", "payments", "order_items", "shop_orders", "inventory", "customers"]


def reset_tables(lake, layer: str = "bronze", tables: list[str] | None = None) -> list[str]:
    """Empty the tables of a layer that exist, children first, keeping schemas.
    Returns the names that were emptied."""
    done = []
    for name in tables or RESET_ORDER:
        if lake.truncate(layer, name) is not None:
            done.append(name)
    return done
