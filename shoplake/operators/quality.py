"""Data-quality rules and the issue log.

Each ``dq_*`` rule returns the violating rows of the latest source states as
``(table_name, key_id, column_name, ...)`` rows, so rules over several tables
union into one report.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import date_lit, ts_lit, utc_date
from shoplake.sources.extracts import EXTRACT_KEYS

ISSUE_LOG_SCHEMA = ("run_date string, layer string, table_name string, rule_name string, "
                    "issue_count bigint, sample_json string, logged_utc_ts timestamp")


def issue_summary(bad: DataFrame, table_name: str, rule_name: str, run_ts: datetime,
                  layer: str = "silver", sample_size: int = 5, sample_cols: int = 10) -> DataFrame:
    """One issue-log row: count of bad rows plus a JSON sample of up to five.

    The sample holds the first ten columns of the smallest rows in column
    order (a distributed top-k, so only five rows per task move), with nulls
    written as JSON null. No row is produced when there are no bad rows.
    """
    cols = bad.columns[:sample_cols]
    count = bad.agg(F.count(F.lit(1)).alias("issue_count")).withColumn("_one", F.lit(1))
    sample = (bad.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
              .limit(sample_size)
              .agg(F.to_json(F.sort_array(F.collect_list(F.struct(*cols))),
                             {"ignoreNullFields": "false"}).alias("sample_json"))
              .withColumn("_one", F.lit(1)))
    run = ts_lit(run_ts)
    return (count.join(sample, "_one").filter(F.col("issue_count") > 0)
            .select(F.date_format(run, "yyyy-MM-dd").alias("run_date"),
                    F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"),
                    F.lit(rule_name).alias("rule_name"), "issue_count", "sample_json",
                    run.alias("logged_utc_ts")))


def _violations(df: DataFrame, table: str, key: str, checks: dict[str, F.Column],
                extra: dict[str, object] | None = None) -> DataFrame:
    """One row per (key, column) whose check is true, from a single pass.

    Every check yields a struct (or null) in one array per row, which is then
    exploded, so a table with several rules is read and deduplicated once.
    """
    items = []
    for column, broken in checks.items():
        fields = [F.lit(column).alias("column_name")]
        fields += [expr(column).alias(name) for name, expr in (extra or {}).items()]
        items.append(F.when(broken, F.struct(*fields)))
    hits = df.select(F.col(key).alias("key_id"),
                     F.explode(F.array_compact(F.array(*items))).alias("_v"))
    return hits.select(F.lit(table).alias("table_name"), "key_id", "_v.*")


# Columns that the rules require beyond the quarantine rules.
REQUIRED_FIELDS = {
    "inventory": ["reorder_level"],
    "shop_orders": ["order_status"],
    "payments": ["payment_method"],
    "product_returns": ["order_item_id", "return_ts", "return_status"],
}

# Allowed values of coded text columns (exact comparison).
ALLOWED_VALUES = {
    ("shop_orders", "channel"): ["Web", "Mobile", "Store"],
    ("payments", "payment_status"): ["Success", "Failed", "Pending"],
    ("payments", "payment_method"): ["Card", "PayLater", "Wallet"],
    ("inventory", "status"): ["Active", "Inactive", "Discontinued"],
    ("product_returns", "return_status"): ["Requested", "Approved", "Completed", "Rejected"],
}

# Amount columns that must not be negative.
NON_NEGATIVE = {
    "inventory": ["reorder_level"],
    "shop_orders": ["total_amount"],
    "order_items": ["line_total", "discount_amount"],
}

# Business timestamps checked against the caller's date bounds.
BUSINESS_TIMES = {
    "shop_orders": "order_ts",
    "payments": "payment_ts",
    "product_returns": "return_ts",
}

# Child -> parent relationships (child table, foreign key, parent table).
RELATIONSHIPS = [
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "inventory"),
    ("payments", "order_id", "shop_orders"),
    ("product_returns", "order_id", "shop_orders"),
    ("product_returns", "order_item_id", "order_items"),
]


def dq_required_fields(latest: dict[str, DataFrame]) -> DataFrame:
    """Latest states missing a required field (an empty string is not missing)."""
    parts = [_violations(latest[t], t, EXTRACT_KEYS[t],
                         {c: F.col(c).isNull() for c in cols})
             for t, cols in REQUIRED_FIELDS.items()]
    return _union(parts)


def dq_allowed_values(latest: dict[str, DataFrame]) -> DataFrame:
    """Latest states whose coded text is outside its list; nulls are not reported."""
    by_table: dict[str, dict[str, F.Column]] = {}
    for (t, c), values in ALLOWED_VALUES.items():
        by_table.setdefault(t, {})[c] = F.col(c).isNotNull() & ~F.col(c).isin(values)
    parts = [_violations(latest[t], t, EXTRACT_KEYS[t], checks,
                         {"bad_value": lambda col: F.col(col).cast("string")})
             for t, checks in by_table.items()]
    return _union(parts)


def dq_negative_amounts(latest: dict[str, DataFrame]) -> DataFrame:
    """Latest states with a negative reorder level, order total, line total or discount."""
    parts = [_violations(latest[t], t, EXTRACT_KEYS[t], {c: F.col(c) < 0 for c in cols},
                         {"value": lambda col: F.col(col).cast("decimal(18,2)")})
             for t, cols in NON_NEGATIVE.items()]
    return _union(parts)


def dq_dates_out_of_range(latest: dict[str, DataFrame], lo: date | str = date(2025, 1, 1),
                          hi: date | str = date(2026, 12, 31)) -> DataFrame:
    """Business timestamps whose UTC date is outside [lo, hi]."""
    lo_d, hi_d = date_lit(lo), date_lit(hi)
    parts = []
    for t, c in BUSINESS_TIMES.items():
        d = utc_date(c)
        parts.append(_violations(latest[t], t, EXTRACT_KEYS[t], {c: (d < lo_d) | (d > hi_d)},
                                 {"value": lambda col: F.col(col)}))
    return _union(parts)


def dq_failed_without_reason(latest_payments: DataFrame) -> DataFrame:
    """Payments whose latest status is exactly 'Failed' with a null reason."""
    return (latest_payments
            .filter((F.col("payment_status") == "Failed") & F.col("failure_reason").isNull())
            .select("payment_id", "order_id", "payment_ts", "amount", "provider"))


def dq_quantity_outliers(latest_items: DataFrame, limit: int = 1000) -> DataFrame:
    """Order lines whose quantity is above ``limit``."""
    return (latest_items.filter(F.col("quantity") > limit)
            .select("order_item_id", "order_id", "product_id", "quantity"))


def dq_orphan_keys(latest: dict[str, DataFrame], extracts: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign keys of latest child states with no parent in any state.

    Missing ids are found first, by counting each id once: a parent with very
    many children is no larger a group than others. They are then dealt anew,
    so that the join to the children is chosen by how many are missing.
    """
    parts = []
    for child, fk, parent in RELATIONSHIPS:
        named = extracts[child].select(F.col(fk).alias("missing_id"), F.lit(False).alias("_there"))
        there = extracts[parent].select(F.col(EXTRACT_KEYS[parent]).alias("missing_id"), F.lit(True).alias("_there"))
        missing = (named.unionByName(there).filter(F.col("missing_id").isNotNull())
                   .groupBy("missing_id").agg(F.bool_or("_there").alias("_there"))
                   .filter(~F.col("_there")).select("missing_id").hint("rebalance"))
        kids = latest[child].select(F.col(EXTRACT_KEYS[child]).alias("child_id"), F.col(fk).alias("missing_id"))
        orphans = kids.join(missing, "missing_id")
        parts.append(orphans.select(F.lit(child).alias("child_table"),
                                    F.lit(fk).alias("child_column"), "child_id", "missing_id"))
    return _union(parts)


def dq_duplicate_keys(extracts: dict[str, DataFrame]) -> DataFrame:
    """Non-null keys seen in more than one row, with the number of distinct rows.

    Rows are first collapsed to distinct whole rows with their multiplicity
    (map-side combined), so a hot key is pre-reduced before its key group.
    """
    parts = []
    for t, key in EXTRACT_KEYS.items():
        df = extracts[t].filter(F.col(key).isNotNull())
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = rows.groupBy(key).agg(F.sum("_copies").alias("row_count"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.filter(F.col("row_count") > 1).select(
            F.lit(t).alias("table_name"), F.col(key).alias("key_id"),
            F.col("row_count").cast("long").alias("row_count"), "distinct_rows"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
