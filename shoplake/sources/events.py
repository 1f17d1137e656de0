"""Raw event messages to the typed event row.

A payload is parsed once into a VARIANT; each field is then read by name and
cast on the JVM side, so a bad field nulls only itself and a message that is
not a JSON object is flagged instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["msg_seq", "received_ts", "event_time", "event_type", "correlation_id",
                 "order_id", "product_id", "channel", "amount", "country", "payment_type",
                 "reason", "inventory_level", "threshold"]

EVENT_SCHEMA = ("msg_seq bigint, received_ts timestamp, event_time timestamp, event_type string, "
                "correlation_id string, order_id bigint, product_id bigint, channel string, "
                "amount double, country string, payment_type string, reason string, "
                "inventory_level int, threshold int")
BAD_MESSAGE_SCHEMA = "msg_seq bigint, received_ts timestamp, payload string"

# Fields of the flat event object and their types.
TEXT_FIELDS = ["event_type", "correlation_id", "channel", "country", "payment_type", "reason"]
NUMBER_FIELDS = {"order_id": "bigint", "product_id": "bigint", "amount": "double",
                 "inventory_level": "int", "threshold": "int"}

# ISO-8601 date-time: 'T' or a space, optional fraction, 'Z', '+00:00' or no zone.
_ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|\+00:00)?$"


def _text(v: Column, name: str) -> Column:
    """A JSON string field; any other JSON type gives null."""
    raw = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _number(v: Column, name: str, sql_type: str) -> Column:
    """A JSON number, or a number written as a quoted string."""
    return F.try_variant_get(v, f"$.{name}", "string").try_cast(sql_type)


def _event_time(v: Column) -> Column:
    text = _text(v, "event_time")
    ok = text.rlike(_ISO_TIME)
    iso = F.concat(F.regexp_extract(text, _ISO_TIME, 1), F.lit("T"),
                   F.regexp_extract(text, _ISO_TIME, 2), F.regexp_extract(text, _ISO_TIME, 3),
                   F.lit("Z"))
    return F.when(ok, iso.try_cast("timestamp"))


def parse_events(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Parse ``(msg_seq, received_ts, payload)`` rows into the event row plus
    ``malformed`` (payload is not a JSON object). Works on batch and stream."""
    v = F.col("_v")
    extra = ["payload"] if keep_payload else []
    parsed = raw.select("msg_seq", "received_ts", *extra, F.try_parse_json("payload").alias("_v"))
    is_object = F.try_variant_get(v, "$", "map<string,string>").isNotNull()
    fields = {"event_time": _event_time(v)}
    for name in TEXT_FIELDS:
        fields[name] = _text(v, name)
    for name, sql_type in NUMBER_FIELDS.items():
        fields[name] = _number(v, name, sql_type)
    cols = [F.when(is_object, fields[c]).alias(c) if c in fields else F.col(c)
            for c in EVENT_COLUMNS]
    return parsed.select(*cols, (~F.coalesce(is_object, F.lit(False))).alias("malformed"), *extra)


def bad_messages(raw_with_flag: DataFrame) -> DataFrame:
    return raw_with_flag.select("msg_seq", "received_ts", "payload")
