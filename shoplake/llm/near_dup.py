"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of a text's word shingles, so texts with few differences differ in few bits.
Texts whose fingerprints differ in at most ``DISTANCE`` bits are linked, and
linked texts form groups.

The search uses an inverted index over the eight bytes of a fingerprint by
position. Three differing bits touch at most three bytes, so two linked
fingerprints share at least five bytes in place, and of any five positions at
least three lie in the same half. Fingerprints are therefore listed under
every three bytes of either half (eight lists each); linked ones always meet
in a list. Within a list the shared bytes of a pair are counted, pairs below
the guaranteed five are dropped, and the bits of the rest are compared.

Copies share a fingerprint and are reduced to one row before all this. A list
gives links from each fingerprint to one root, not all pairs, so that large
groups of near copies cost no more rows than they have members.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, stored, text_bytes
from .components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
SHARED_BYTES = 8 - DISTANCE
# The three byte positions of each list: all triples within either half.
TRIPLES = [t for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for t in combinations(half, 3)]
# Longer lists are compared in blocks of this many fingerprints.
LIST_BLOCK = 20_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: ASCII case and white space do not matter, repeats count.

    A text of fewer words than a shingle is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str | Column) -> Column:
    """The SimHash of a text column as a long (null text: that of an empty one)."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t) for t in text_bytes(texts)], pa.int64())

    return F.arrow_udf(run, "long").asNondeterministic()(text)


def roots_in_list(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among a list's fingerprints: each linked one with the root of its group.

    Groups grow outwards from a root over the fingerprints not yet reached, so a
    tight group is settled by its first few members.
    """
    rest, child, root = np.unique(prints).view(np.uint64), [], []
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        border = [start]
        while border and len(rest):
            differ = rest ^ border.pop()
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = shared >= SHARED_BYTES
            near[near] = np.bitwise_count(differ[near]) <= DISTANCE
            if near.any():
                found, rest = rest[near], rest[~near]
                child.append(found)
                root.append(np.full(len(found), start))
                border.extend(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *child]).view(np.int64), np.concatenate([none, *root]).view(np.int64)


def fingerprint_links(prints: DataFrame, column: str = "fp") -> DataFrame:
    """``(u, v)`` links that connect all distinct fingerprints within ``DISTANCE`` bits."""
    def byte(i: int) -> Column:
        return F.shiftrightunsigned(F.col(column), 56 - 8 * i).bitwiseAND(F.lit(255))

    keys = F.array(*[F.lit(n * (1 << 24)) + byte(i) * (1 << 16) + byte(j) * (1 << 8) + byte(k)
                     for n, (i, j, k) in enumerate(TRIPLES)])
    listed = prints.select(F.col(column).alias("fp"), F.explode(keys).alias("key"))
    long = (listed.groupBy("key").count().where(F.col("count") > LIST_BLOCK)
            .select("key", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    blocks = (listed.join(long, "key", "left").withColumn("own", F.coalesce(own, F.lit(0)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - 1)))
              .groupBy("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))

    def link(lists: pa.Array) -> pa.Array:
        out = []
        for prints in lists:
            child, root = roots_in_list(np.array(prints.values, np.int64))
            out.append([{"u": int(u), "v": int(v)} for u, v in zip(child, root)])
        return pa.array(out, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    linked = F.arrow_udf(link, "array<struct<u:long,v:long>>")
    return blocks.select(F.explode(linked("fps")).alias("l")).select("l.u", "l.v").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key of the row's group: all texts reachable
    over links, itself included. Null and empty texts have fingerprint 0 and
    group like any other. Keys may repeat; null keys never name a group unless
    it has no other key. An empty table gives an empty result.
    """
    bounded_batches(docs.sparkSession)
    marked = stored(docs.select(F.col(key).alias("key"), fingerprint(text).alias("fp")), "fingerprints")
    prints = marked.groupBy("fp").agg(F.min("key").alias("first"))
    linked = (connected_components(fingerprint_links(prints))
              .join(prints, F.col("node") == F.col("fp")).select("fp", "root", "first"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("low"))
    moved = linked.join(lowest, "root").select("fp", "low")
    groups = prints.join(moved, "fp", "left").select("fp", F.coalesce("low", "first").alias("component_id"))
    return marked.join(groups, "fp").select(F.col("key").alias(key), "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that of the smallest key; columns unchanged.

    Rows that repeat a key are one document and stay or go together. Rows
    without a key cannot stand for a group and all stay.
    """
    groups = near_duplicate_groups(docs, key, text)
    extra = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(extra, key, "left_anti").select(*docs.columns)
