"""Helpers shared by the training-data operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import shared_dir

# Rows per Arrow batch: texts can be long, and a worker holds whole batches.
ROWS_PER_BATCH = 512


def bounded_batches(spark: SparkSession) -> None:
    """Keep the batches handed to Python workers small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def remainder(key: str | Column, n: int) -> Column:
    """crc32 of a key written as text, modulo ``n``; a null key counts as ''."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % n).cast("int")


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write rows to a new folder of the shared directory and read them back.

    With ``by`` the table is cut into folders by that column, so that a filter
    on it reads only those that it names.

    Cuts the lineage: later steps, and retries after a lost executor, start
    from the written table instead of computing it again.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _ByValue:
    """Pickles an object together with its class, and unpickles as the object itself."""

    def __init__(self, thing: Any):
        self.thing = thing

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.thing),)


def shared(spark: SparkSession, thing: Any) -> Callable[[], Any]:
    """Broadcast an object with its class; the result returns it inside tasks.

    A worker keeps one copy, changes included, for its later tasks.
    """
    packed = spark.sparkContext.broadcast(_ByValue(thing))
    return lambda: packed.value


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table to join with, sent to all executors only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    return "_" + max(df.columns, key=len, default="")


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow array (null: empty)."""
    return [b if b is not None else b"" for b in texts.cast(pa.binary()).to_pylist()]


def sampled(df: DataFrame, key: str, at_most: int, strata: str | None = None) -> DataFrame:
    """About ``at_most`` rows (per value of ``strata``), the same ones on each run.

    Rows are taken by a hash of their key, at a rate that follows the row counts.
    """
    spread = F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1_000_000))
    if strata is None:
        rate = min(1.0, at_most / max(1, df.count()))
        return df.where(spread < int(rate * 1_000_000) + 1) if rate < 1 else df
    rates = df.groupBy(strata).agg(F.least(F.lit(1.0), F.lit(at_most) / F.count("*")).alias("_rate"))
    return (df.join(F.broadcast(rates), strata)
            .where(spread < F.col("_rate") * 1_000_000 + 1).drop("_rate"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0,
                 rounds: int = 60) -> np.ndarray:
    """Weights (last: bias) of a logistic regression, drawn towards ``prior`` where data are few."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = prior.astype(float).copy()

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + strength / 2 * ((w - prior) ** 2).sum())

    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)),
                               x.T @ (p - y) + strength * (w - prior))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
