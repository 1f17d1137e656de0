"""Documents that share most of their word n-grams, found without comparing all pairs.

A document is the set of its distinct n-grams of ``SHINGLE_WORDS`` words. Two
documents link if at least ``SIMILARITY`` per cent of the n-grams that either
holds are in both; linked documents form groups.

Of ``n`` n-grams a document can miss at most ``spare(n)`` in a partner. Most
documents have more than that which no other one holds, and are done with a
look at the n-grams of a part of all hashes. Put in one order for the whole
corpus, rare n-grams first, two partners meet among their first
``spare(n) + 1``. Only these prefixes are indexed.

N-grams of widespread passages would bring together documents that have
nothing else in common. Those in more documents than a bound of ``CLASSES``
are indexed in combinations: they are dealt to small parts by their hash, and
of each part all combinations of k are listed. A part with k shared n-grams
has a shared combination, one with fewer hides at most k - 1, and the prefix
is extended to make up for these. So no link is lost. Lists with the same
members are compared once, with the whole sets, and give links from each
member to one root instead of all pairs.

Copies have the same set and are reduced to one before all this.
"""

from __future__ import annotations

from itertools import accumulate, combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, small_side, stored, text_bytes
from .components import connected_components

SHINGLE_WORDS = 4
SIMILARITY = 85
# N-grams in more documents than the bound are indexed in combinations of that many.
CLASSES = ((50, 2), (10_000, 3))
# The first look takes the n-grams whose hashes lie in one of this many equal parts.
HASH_PARTS = 4
# Lists are compared in blocks of about this many n-grams.
BLOCK_GRAMS = 1_000_000


def spare(n: int) -> int:
    """How many of ``n`` n-grams a linked document may lack."""
    return n * (100 - SIMILARITY) // 100


def shingles(text: bytes, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams; ASCII case and white space do not matter.

    A text of fewer words than an n-gram is one n-gram; no words give none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    last = ends[min(words_each, len(words)) - 1:]
    return np.unique(np.array([digest(joined[a:b - 1]) for a, b in zip([0, *ends], last)], np.uint64))


def shingle_sets(text: str | Column, whole: bool = True) -> Column:
    """``set_id``, ``n`` and ``grams`` of a text column (no words: a null ``set_id``).

    Unless ``whole``, ``grams`` are those in the first of ``HASH_PARTS`` parts of all hashes.
    """
    def run(texts: pa.Array) -> pa.Array:
        sets = [shingles(t) for t in text_bytes(texts)]
        ids = [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) if len(s) else None for s in sets]
        sizes = [len(s) for s in sets]
        if not whole:
            sets = [s[:np.searchsorted(s, np.uint64((1 << 64) // HASH_PARTS))] for s in sets]
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _lists(sets)],
                                          ["set_id", "n", "grams"])

    return F.arrow_udf(run, "set_id long, n long, grams array<long>").asNondeterministic()(text)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)])
                                                                         .view(np.int64)))


def signatures(n: int, grams: np.ndarray, holders: np.ndarray) -> set[tuple[int, int]]:
    """The ``(size class, list)`` pairs under which a set of ``n`` n-grams is indexed.

    ``grams`` are those that other documents hold too, ``holders`` the number
    of their documents; the rest come first in the order and need no list.
    """
    need, found = spare(n) + 1 - (n - len(grams)), set()
    together = np.ones(len(grams), np.int64)
    for bound, k in CLASSES:
        together[holders > bound] = k
    # a partner can be smaller, down to the similarity, and fall into the next lower class
    for size in {n.bit_length(), (-(-n * SIMILARITY // 100)).bit_length()} if need > 0 else ():
        parts = np.where(together > 1, grams % np.uint64(max(1, (1 << size) // 8)), 0)
        order = np.lexsort((grams, parts, together))
        left = need
        for (k, _), members in groupby(order.tolist(), lambda i: (together[i], parts[i])):
            taken = list(members)[:left + int(k) - 1]
            if len(taken) >= k:
                found.update((size, xxhash.xxh64_intdigest(grams[list(c)].tobytes()) - (1 << 63))
                             for c in combinations(taken, int(k)))
                left -= len(taken) - int(k) + 1
            if left <= 0:
                break
    return found


def roots_among(grams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets, given end to end: the place of each linked one and that of its group's root.

    Groups grow outwards from a root over the sets not yet reached, so a tight
    group is settled by its first few members.
    """
    sizes = np.diff(ends)
    gram = np.unique(grams, return_inverse=True)[1]
    left, owner = gram, np.repeat(np.arange(len(sizes)), sizes)
    waiting = np.ones(len(sizes), bool)
    child, root = [], []
    for start in range(len(sizes)):
        border = [start] if waiting[start] else []
        waiting[start] = False
        while border and waiting.any():
            one, held = border.pop(), np.zeros(len(gram) + 1, bool)
            held[gram[ends[one]:ends[one + 1]]] = True
            both = np.bincount(owner[held[left]], minlength=len(sizes))
            near = waiting & (100 * both >= SIMILARITY * (sizes[one] + sizes - both))
            if near.any():
                waiting &= ~near
                found = np.flatnonzero(near)
                child.extend(found)
                root.extend([start] * len(found))
                border.extend(found)
                rest = waiting[owner]
                left, owner = left[rest], owner[rest]
    return np.array(child, np.int64), np.array(root, np.int64)


def open_sets(sets: DataFrame) -> DataFrame:
    """``(set_id, text_id)``, one row for each set that may link with a different one.

    ``sets`` has ``set_id``, ``n``, ``text_id`` and some ``grams``, chosen by hash. A set
    with more than ``spare(n)`` of them to itself is out.
    """
    alone = (sets.select("set_id", F.explode("grams").alias("gram")).groupBy("gram")
             .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    each = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n").alias("n"), F.min("text_id").alias("text_id"))
    can_link = (F.floor(F.col("n") * (100 - SIMILARITY) / 100) >= F.coalesce("alone", F.lit(0))) & (
        100 * F.col("n") >= SIMILARITY * (F.col("n") + 1))
    return each.join(alone, "set_id", "left").where(can_link).select("set_id", "text_id")


def set_links(rest: DataFrame) -> DataFrame:
    """``(u, v)`` links that connect all different sets of enough similarity.

    ``rest`` is a stored table with the columns of :func:`shingle_sets`, one row per set.
    """
    held = rest.select("set_id", "n", F.explode("grams").alias("gram"))
    holders = stored(held.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1"), "holders")
    shared = (held.join(small_side(holders), "gram").groupBy("set_id", "n")
              .agg(F.collect_list(F.struct("gram", "holders")).alias("g")))

    def index(n: pa.Array, grams: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([[{"size": s, "list": k} for s, k in signatures(
            m.as_py(), np.array(g.values, np.int64).view(np.uint64), np.array(c.values, np.int64))]
            for m, g, c in zip(n, grams, counts)], pa.list_(pa.struct([("size", pa.int32()), ("list", pa.int64())])))

    listed = F.arrow_udf(index, "array<struct<size:int,list:long>>").asNondeterministic()
    postings = stored(shared.select("set_id", "n", F.explode(listed("n", "g.gram", "g.holders")).alias("l"))
                      .select("set_id", "n", "l.*"), "postings")
    members = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
               F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"), F.sum("n").alias("total")]
    lists = (postings.groupBy("size", "list").agg(*members).where("members > 1")
             .groupBy("size", "members", "x", "y", "total").agg(F.min("list").alias("list"))
             .select("size", "list", F.ceil(F.col("total") / BLOCK_GRAMS).cast("int").alias("blocks")))

    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    blocks = (postings.join(small_side(stored(lists, "lists")), ["size", "list"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .join(rest.select("set_id", "grams"), "set_id")
              .groupBy("size", "list", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.collect_list(F.struct("set_id", "grams")).alias("sets")).where(F.size("sets") > 1))

    def link(ids: pa.Array, grams: pa.Array) -> pa.Array:
        out = []
        for names, held in zip(ids, grams):
            names, held = np.array(names.values, np.int64), held.values
            ends = np.cumsum([0, *held.value_lengths().to_numpy(zero_copy_only=False)])
            child, root = roots_among(held.flatten().to_numpy(), ends)
            out.append([{"u": int(u), "v": int(v)} for u, v in zip(names[child], names[root])])
        return pa.array(out, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    linked = F.arrow_udf(link, "array<struct<u:long,v:long>>").asNondeterministic()
    return blocks.select(F.explode(linked("sets.set_id", "sets.grams")).alias("l")).select("l.u", "l.v").distinct()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key of the row's group: all texts that it
    reaches over links, itself included. Null texts and those without words
    have no n-grams and link with nothing. Keys may repeat; null keys never
    name a group unless it has no other key. An empty table gives an empty
    result.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    sets = stored(texts.select("key", "text_id", shingle_sets("text", whole=False).alias("s"))
                  .select("key", "text_id", "s.*"), "shingles")
    rest = (texts.join(small_side(stored(open_sets(sets), "open")), "text_id", "left_semi").dropDuplicates(["text_id"])
            .select(shingle_sets("text").alias("s")).select("s.*"))
    copies = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("key").alias("first"), F.count("*").alias("rows"))
    linked = (connected_components(set_links(stored(rest, "sets"))).join(copies, F.col("node") == F.col("set_id"))
              .select("set_id", "root", "first"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = (linked.join(lowest, "root").select("set_id", "component_id")
              .unionByName(copies.where("rows > 1").join(linked, "set_id", "left_anti")
                           .select("set_id", F.col("first").alias("component_id"))))
    return (sets.select("key", "n", "set_id").join(small_side(stored(groups, "groups")), "set_id", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))
