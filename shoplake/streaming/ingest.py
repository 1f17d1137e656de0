"""Streaming ingest of the raw event feed into the event table.

Two checkpointed file sinks read the same feed: parsed events go to the
event table, messages that are not JSON objects to the bad-message table.
The file sink commits each micro-batch through its metadata log, so a stop
and restart at any point lands every message exactly once, and readers
(batch or stream) only ever see committed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, parse_events
from shoplake.sources.extracts import EXTRACT_SCHEMAS


@dataclass
class EventPaths:
    """Where the event table, bad messages and stream checkpoints live."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def bad(self) -> str:
        return f"{self.root}/bad_messages"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name}"


def feed_stream(spark: SparkSession, folder: str, pattern: str = "event_feed*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed landed as Parquet files in ``folder``, read as a stream."""
    reader = (spark.readStream.schema(EXTRACT_SCHEMAS["event_feed"])
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_event_ingest(feed: DataFrame, paths: EventPaths, available_now: bool = True,
                       processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the two ingest queries; returns them so callers can wait or stop."""
    parsed = parse_events(feed, keep_payload=True)
    good = parsed.filter(~F.col("malformed")).select(*EVENT_COLUMNS)
    bad = parsed.filter(F.col("malformed")).select("msg_seq", "received_ts", "payload")
    queries = []
    for name, df, path in (("events", good, paths.events), ("bad_messages", bad, paths.bad)):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", paths.checkpoint(name)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        queries.append(writer.start())
    return queries


def event_stream(spark: SparkSession, paths: EventPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event table read as a stream (only committed files)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths.events)


def read_events(spark: SparkSession, paths: EventPaths) -> DataFrame:
    """The event table read as a batch."""
    return spark.read.schema(EVENT_SCHEMA).parquet(paths.events)


def read_bad_messages(spark: SparkSession, paths: EventPaths) -> DataFrame:
    return spark.read.schema("msg_seq bigint, received_ts timestamp, payload string").parquet(paths.bad)
