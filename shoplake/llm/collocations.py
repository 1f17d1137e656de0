"""Phrases whose words belong together, found by dynamic itemset counting.

The texts are cut into ``SHARDS`` shards, which are scanned in turn, over and
over. Words are looked for from the start. A longer phrase joins the search as
soon as the two phrases that it is made of, without its last and without its
first word, have turned out common enough, and stays for one full cycle of
the shards. Phrases of all lengths are thus counted side by side, and those
made of rare parts never are.

A phrase can only reach ``MIN_COUNT`` if one of the shards holds its share of
that, so a single shard's count decides. What has reached it is kept in a table
of slots by hash, one byte each: the step from which longer phrases may build
on it. Two phrases in one slot only mean that some are looked for in vain. The
table's size follows the corpus up to ``MOST_SLOTS``, and every task can hold it.

A closing scan counts the phrases found exactly, by their text. A phrase then
scores by how often it occurs against its two parts, cut where that is lowest,
and phrases that mostly occur inside a longer one are left to that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import bounded_batches, shared, small_side, stored, text_bytes

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 4
# A phrase gives way to a longer one that has this share (per cent) of its occurrences.
COVERED = 80
SCALE = 2_000_000
MOST_SLOTS = 1 << 26
# Texts are counted in heaps of about this many bytes.
HEAP_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A dot stands for all of .,;:!? and line breaks, so no word can be one.
_BREAKS = bytes.maketrans(b",;:!?\n\r\v\f", b"." * 9)


class Phrases:
    """The words of many texts of one language in a row, with a hash for each phrase."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        plain = b".".join(texts).lower().translate(_BREAKS).replace(b".", b" . ").strip()
        words = pc.ascii_split_whitespace(pa.array([plain], pa.large_string())).flatten().dictionary_encode()
        self.words = words.dictionary.to_numpy(zero_copy_only=False)
        self.ids = words.indices.to_numpy()
        hashes = (hash_array(self.words, categorize=False) ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _MIX
        inside = (self.words != "") & (self.words != ".")
        self.hashes, self.inside = [hashes[self.ids]], [inside[self.ids]]
        for k in range(1, MAX_WORDS):  # no phrase goes over a break
            before, last = self.hashes[-1][:-1], self.hashes[0][k:]
            self.hashes.append(before * _MIX + last)
            self.inside.append(self.inside[-1][:-1] & self.inside[0][k:])

    def texts(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The phrases of ``length`` words from these places on."""
        out = self.words[self.ids[starts]]
        for k in range(1, length):
            out = out + " " + self.words[self.ids[starts + k]]
        return out


def _heaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """The phrases of a partition's ``(lang, text)`` rows, some megabytes of one language at a time."""
    heaps: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            heaps.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > HEAP_BYTES:
                yield Phrases(lang, heaps.pop(lang))
                sizes.pop(lang)
    for lang, texts in heaps.items():
        yield Phrases(lang, texts)


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[hashes & np.uint64(len(table) - 1)]


def shard_counts(texts: DataFrame, table: Callable[[], np.ndarray], step: int) -> DataFrame:
    """``(phrase, count)`` by hash of all phrases that are looked for at this step."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = table()
        for heap in _heaps(batches):
            for k in range(MAX_WORDS - 1):  # nothing builds on the longest, which the closing scan counts
                if k:
                    parts = _slots(heap.hashes[k - 1], since)
                    first, last = np.minimum(parts[:-1], parts[1:]), np.maximum(parts[:-1], parts[1:])
                    wanted = heap.inside[k] & (first > 0) & (last <= step) & (step < last + SHARDS)
                elif step < SHARDS:
                    wanted = heap.inside[0]
                else:
                    continue
                found, counts = np.unique(heap.hashes[k][wanted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["phrase", "count"])

    return texts.mapInArrow(count, "phrase long, count long").groupBy("phrase").agg(F.sum("count").alias("count"))


def exact_counts(texts: DataFrame, table: Callable[[], np.ndarray]) -> DataFrame:
    """``(lang, phrase, words, count)`` of the phrases found; the row without a phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = table()
        for heap in _heaps(batches):
            common = heap.inside[0]
            phrases, lengths, counts = [[None]], [[0]], [[int(common.sum())]]
            for k in range(MAX_WORDS):
                common = common[:-1] & common[1:] & heap.inside[k] if k else common
                if k < MAX_WORDS - 1:
                    common = common & (_slots(heap.hashes[k], since) > 0)
                where = np.flatnonzero(common)
                _, at, found = np.unique(heap.hashes[k][where], return_index=True, return_counts=True)
                phrases.append(heap.texts(where[at], k + 1))
                lengths.append(np.full(len(at), k + 1))
                counts.append(found)
            phrases = pa.array(np.concatenate(phrases), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([heap.lang]).take(pa.array(np.zeros(len(phrases), int))), phrases,
                 pa.array(np.concatenate(lengths), pa.int32()), pa.array(np.concatenate(counts), pa.int64())],
                ["lang", "phrase", "words", "count"])

    return (texts.mapInArrow(count, "lang string, phrase string, words int, count long")
            .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")))


def common_phrases(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, words, count)`` of all words and phrases that occur ``MIN_COUNT`` times in a language.

    The row of a language without a phrase counts all its words. Letters A-Z
    count as small ones; a null text is empty, a null language ``und``. Repeated
    rows count each time. An empty table gives an empty result.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    shards = stored(texts.withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int")), "shards", by="shard")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    since = np.zeros(min(MOST_SLOTS, 1 << max(10, (size // 128).bit_length())), np.uint8)
    step = last = 0
    while step < max(SHARDS, min(last + SHARDS, SHARDS * (MAX_WORDS - 1))):
        shard = shards.where(F.col("shard") == step % SHARDS).select("lang", "text")
        found = shard_counts(shard, shared(docs.sparkSession, since), step)
        slots = (found.where(F.col("count") >= -(-MIN_COUNT // SHARDS))
                 .select(F.col("phrase").bitwiseAND(F.lit(len(since) - 1)).cast("int").alias("slot")).distinct())
        slots = slots.toArrow()["slot"].to_numpy()  # no more than the table has
        step += 1
        new = slots[since[slots] == 0]
        if len(new):
            since[new], last = step, step
    counts = exact_counts(texts, shared(docs.sparkSession, since))
    return stored(counts.where(F.col("phrase").isNull() | (F.col("count") >= MIN_COUNT)), "phrases")


def collocations(docs: DataFrame, per_language: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``per_language`` best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a``, ``l`` and ``r`` count the phrase and its parts before and after the cut,
    ``n`` all words of the language. Ties in the score go to the more frequent
    phrase, then to the first in byte order. See :func:`common_phrases` for odd rows.
    """
    counted = common_phrases(docs, text, lang)
    sizes = counted.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    known = counted.where("phrase IS NOT NULL")
    phrases = known.where("words > 1").withColumnRenamed("count", "a")

    def part(name: str, column: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("count").alias(column))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = (cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                              "right": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    score = F.expr(f"CAST(a AS decimal(20,0)) * {SCALE} DIV (CAST(l AS decimal(20,0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < COVERED * F.col("a").cast("decimal(20,0)"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_language)
            .join(small_side(sizes), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
