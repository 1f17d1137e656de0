"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Run time used when a caller does not pass one, so that re-running a job on the
# same extracts writes identical rows. Schedulers pass the real start time.
DEFAULT_RUN_TS = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Starting settings for a large cluster (tune per workload).

    Shuffles start with about three partitions per core and adaptive execution
    coalesces them to ~256 MB; scans split files at 256 MB; joins whose side
    is estimated under 64 MB at run time are broadcast; partitions over 5x the
    median (and over 512 MB) are split by the skew-join rule.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def build_session(master: str | None = None, app: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time zone, adaptive execution with partition coalescing and
    skew-join splitting, Arrow for pandas exchange, and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All business dates are UTC dates; pin the session zone before planning."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables, checkpoints and stream state, shared by all executors.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context). Only a local-mode session without either gets a fresh
    private folder, so that tests and ad hoc runs work; a cluster session
    without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/rdd-checkpoints")
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def as_utc(ts: datetime | str | None, default: datetime = DEFAULT_RUN_TS) -> datetime:
    """Normalise a caller's timestamp argument to an aware UTC datetime."""
    if ts is None:
        return default
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
