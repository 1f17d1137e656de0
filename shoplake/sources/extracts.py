"""The six operational extracts and how to read them.

An extract is a change capture: one row per captured state of a source row,
keyed by a one-column natural key and stamped with ``modified_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Natural key of each operational extract.
EXTRACT_KEYS = {
    "customers": "customer_id",
    "inventory": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
    "product_returns": "return_id",
}

EVENT_FEED = "event_feed"
ACCESS_GRANTS = "access_grants"

# Declared schemas of the extracts (ids widened to long, money kept decimal).
EXTRACT_SCHEMAS = {
    "customers": (
        "customer_id bigint, customer_key string, first_name string, last_name string, "
        "email string, phone string, country string, state string, city string, "
        "postal_code string, segment string, status string, created_ts timestamp, "
        "modified_ts timestamp"),
    "inventory": (
        "product_id bigint, sku string, product_name string, brand string, category string, "
        "unit_price decimal(18,2), currency string, current_qty int, reorder_level int, "
        "status string, created_ts timestamp, modified_ts timestamp"),
    "shop_orders": (
        "order_id bigint, order_number string, customer_id bigint, order_ts timestamp, "
        "order_status string, channel string, country string, subtotal_amount decimal(18,2), "
        "tax_amount decimal(18,2), shipping_amount decimal(18,2), total_amount decimal(18,2), "
        "currency string, correlation_id string, created_ts timestamp, modified_ts timestamp"),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(18,2), discount_amount decimal(18,2), line_total decimal(18,2), "
        "created_ts timestamp, modified_ts timestamp"),
    "payments": (
        "payment_id bigint, order_id bigint, payment_ts timestamp, payment_method string, "
        "provider string, payment_status string, amount decimal(18,2), currency string, "
        "failure_reason string, created_ts timestamp, modified_ts timestamp"),
    "product_returns": (
        "return_id bigint, order_id bigint, order_item_id bigint, return_ts timestamp, "
        "return_reason string, return_status string, refund_amount decimal(18,2), "
        "refund_status string, created_ts timestamp, modified_ts timestamp"),
    "event_feed": "msg_seq bigint, received_ts timestamp, source_partition int, payload string",
    "access_grants": "user_email string, access_type string, access_value string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed extract (Parquet) with its declared schema.

    Declaring the schema skips footer inference and pins column types; the
    Parquet scan still prunes columns and pushes filters.
    """
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(table_path(data_dir, name))



def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Full scan of a source table over JDBC.

    With a numeric partition column and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
