"""Benchmark passages in training documents.

An item of a benchmark leaks if some passage of a document is nearly the same.
Documents are read in windows of an item's own length; a window and an item get
a 64-bit SimHash of their word shingles each, and a multi-index search finds
every pair whose fingerprints differ in at most ``RADIUS`` bits. A pair counts
if the exact weighted similarity of its shingles is at least ``SIMILARITY``.

The search rests on two guarantees. A window that shares no shingle with any
item can't be similar to one, so only windows that do are fingerprinted, each
at the place where the shared shingle lines up with the item. And of the four
16-bit blocks of a fingerprint at least one differs in at most ``RADIUS // 4``
bits, so listing every window under the blocks one bit away and every item
under those two bits away brings all such pairs together.

All steps are DataFrame operations on the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_side, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15


def shingles(text: str | Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``n`` words, in order; punctuation and case don't matter."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - n),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))

    # the inner function names the word array once, so that it isn't split again for every shingle
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= n, hashed(w))
                                 .otherwise(F.array().cast("array<bigint>"))))


def simhash(hashes: Column) -> Column:
    """Majority vote of every bit over an array of 64-bit hashes."""
    def bit(b: int) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(b)).cast("int"))
        return F.when(2 * votes > F.size(hashes), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0))

    bits = [bit(b) for b in range(64)]
    out = bits[0].cast("bigint")
    for one in bits[1:]:
        out = out.bitwiseOR(one.cast("bigint"))
    return out


def blocks_within(fp: str, flips: int) -> Column:
    """Keys of the four 16-bit blocks of a fingerprint with up to ``flips`` bits changed."""
    masks = [sum(1 << b for b in c) for k in range(flips + 1) for c in combinations(range(16), k)]
    numbered = F.array(*[F.shiftrightunsigned(F.col(fp), 16 * i).bitwiseAND(F.lit(0xFFFF)) + (i << 16)
                         for i in range(4)])
    return F.flatten(F.transform(numbered, lambda block: F.transform(
        F.array(*map(F.lit, masks)), lambda mask: block.bitwiseXOR(mask.cast("bigint")))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays: shared count over joint count, repeats included."""
    def count(x: Column, h: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _hits_needed(n: Column) -> Column:
    """Fewest shingles in line that a window of ``n`` shingles shares with a similar item.

    At the least similarity they share ``2 s / (1 + s)`` of ``n``. Every edit
    that shifts the words after it costs four shingles or more, so the rest
    bounds the number of stretches over which the shared ones are spread.
    """
    shared = 2 * SIMILARITY / (1 + SIMILARITY)
    return shared * n / (1 + (1 - shared) * n / (SHINGLE_WORDS - 1))


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(text_id, key, start, n, window, fp)``: item-sized windows that may be similar to an item."""
    known = stored(items.select("n", F.posexplode("theirs").alias("at", "shingle"), "item"), "benchmark-shingles")
    seen = docs.select("text_id", F.posexplode(shingles("text")).alias("pos", "shingle"))
    places = stored(seen.join(small_side(known), "shingle")
                    .groupBy("text_id", "item", "n", (F.col("pos") - F.col("at")).alias("start")).count()
                    .where(F.col("count") >= _hits_needed(F.col("n")))
                    .groupBy("text_id").agg(F.collect_set(F.struct("start", "n")).alias("places")), "leak-places")
    cut = docs.join(small_side(places), "text_id").select(
        "text_id", "key", F.explode(F.flatten(F.transform(F.array(shingles("text")), lambda all: F.transform(
            "places", lambda p: F.struct(
                F.greatest(p.start, F.lit(0)).alias("start"), p.n.alias("n"),
                F.slice(all, F.greatest(p.start, F.lit(0)) + 1, p.n + F.least(p.start, F.lit(0))).alias("window"))))))
        .alias("w")).select("text_id", "key", "w.*")
    return stored(stored(cut, "leak-windows").withColumn("fp", simhash(F.col("window"))), "leak-windows")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item, start, n_shingles, distance, similarity, text_id)`` of every item in every document.

    One row per document and leaked item, for its most similar window; ``start``
    counts the document's words before it and ``text_id`` is the xxhash64 of the
    text. Items and texts that are null or have under ``SHINGLE_WORDS`` words
    are too short to prove a leak and never match; repeated rows match alike;
    an empty table on either side gives an empty result.
    """
    theirs = (benchmark.select(F.col(item).alias("item"), shingles(item_text).alias("theirs"))
              .where(F.size("theirs") > 0).distinct())
    items = stored(stored(theirs, "benchmark").select("item", "theirs", F.size("theirs").alias("n"),
                                                      simhash(F.col("theirs")).alias("their_fp")), "benchmark")
    docs = docs.select(F.xxhash64(text).alias("text_id"), F.col(key).alias("key"), F.col(text).alias("text"))
    windows = _windows(docs, items)

    ours = windows.select("fp", "n").distinct().withColumn("block", F.explode(blocks_within("fp", 1)))
    listed = items.select("their_fp", "n").distinct().withColumn("block", F.explode(blocks_within("their_fp", 2)))
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("their_fp")))
    pairs = (ours.join(listed, ["n", "block"]).select("fp", "their_fp", "n", distance.alias("distance"))
             .where(F.col("distance") <= RADIUS).distinct())
    similar = (windows.join(small_side(stored(pairs, "leak-pairs")), ["fp", "n"])
               .join(small_side(items), ["their_fp", "n"])
               .withColumn("similarity", weighted_similarity(F.col("window"), F.col("theirs")))
               .where(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n", (-F.col("distance")).alias("near")))
    return (similar.groupBy("text_id", "key", "item").agg(best.alias("best"))
            .select(F.col("key").alias(key), F.col("item").alias(item if item != key else "item"),
                    (-F.col("best.back")).alias("start"), F.col("best.n").alias("n_shingles"),
                    (-F.col("best.near")).alias("distance"), "best.similarity", "text_id"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaks = find_leaks(docs.select(F.lit(0).alias("_key"), text), benchmark, "_key", text, item, item_text)
    bad = stored(leaks.select(F.col("text_id").alias("_text_id")).distinct(), "leaked-texts")
    return docs.join(small_side(bad), F.xxhash64(docs[text]) == F.col("_text_id"), "left_anti")
