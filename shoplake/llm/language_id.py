"""Language identification by prediction by partial matching.

For every language a variable-order context tree over bytes holds how often
each byte followed each context. A byte costs ``-log2`` of its probability in
the longest known context; where it never followed that context, the cost of
an escape is paid and the next shorter context decides (escape estimate C: as
many escapes as distinct successors). The language that encodes a text in the
fewest bits is its language.

The counts are frozen after training, so the cost of any (context, byte) pair
is a constant. They are tabulated once, and a text is scored with a few array
lookups per byte: no adaptive state, whole texts at any length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, sampled, shared, text_bytes

UNDETERMINED = "und"
# Bounds of the training sample: documents per language and characters per document.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 20_000
ORDER = 4
# Contexts kept over all languages together are at most this many divided by the languages.
CONTEXT_BUDGET = 24_000
_WINDOW = 1 << 19
_GAP = b" " * ORDER


class ContextTrees:
    """Code lengths in bits of every byte after every known context, per language."""

    def __init__(self, samples: dict[str, list[bytes]], order: int = ORDER, budget: int = CONTEXT_BUDGET):
        self.languages, self.order = sorted(samples), order
        if not samples:
            return
        n_lang = len(self.languages)
        streams = [np.frombuffer(_GAP + _GAP.join(samples[x]), np.uint8) for x in self.languages]
        grams = [[_grams(s, k + 1) for s in streams] for k in range(order + 1)]
        levels = [np.zeros(1, np.int64)]
        left = max(1, budget // n_lang) - 1
        for k in range(1, order + 1):
            # a context is a gram without its last byte; its shorter context must be known too
            ctx, n = _total([(g >> 8, c) for g, c in grams[k]])
            known = np.isin(ctx & ((1 << 8 * (k - 1)) - 1), levels[-1]) & (n >= 8)
            ctx, n = ctx[known], n[known]
            keep = np.sort(np.argsort(-n, kind="stable")[:left // (order + 1 - k)])
            levels.append(ctx[keep])
            left -= len(keep)
        first = np.cumsum([0, *map(len, levels)])
        self.longer = np.full((first[-1], 256), -1, np.int32)
        self.bits = np.zeros((first[-1], 256, n_lang), np.float32)
        for k, ctx in enumerate(levels):
            nodes = first[k] + np.arange(len(ctx))
            if k:
                shorter = first[k - 1] + np.searchsorted(levels[k - 1], ctx & ((1 << 8 * (k - 1)) - 1))
                self.longer[shorter, ctx >> 8 * (k - 1)] = nodes
            for j in range(len(self.languages)):
                gram, count = grams[k][j]
                at = np.searchsorted(ctx, gram >> 8).clip(max=len(ctx) - 1)
                hit = ctx[at] == gram >> 8 if len(ctx) else np.zeros(len(gram), bool)
                seen = np.zeros((len(ctx), 256))
                seen[at[hit], gram[hit] & 255] = count[hit]
                total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
                below = self.bits[shorter, :, j] if k else 8.0
                with np.errstate(divide="ignore", invalid="ignore"):
                    escape = np.where(total > 0, np.log2((total + distinct) / np.maximum(distinct, 1)), 0)
                    self.bits[nodes, :, j] = np.where(seen > 0, np.log2((total + distinct) / seen), escape + below)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes under each language."""
        sizes = np.array([len(t) + len(_GAP) for t in texts])
        ends = np.cumsum(sizes)
        data = np.frombuffer(_GAP + b"".join(t + _GAP for t in texts), np.uint8)[len(_GAP) - self.order:]
        out = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(data) - self.order, _WINDOW):
            part = data[start:start + _WINDOW + self.order]
            n = len(part) - self.order
            node, alive = np.zeros(n, np.int32), None
            for k in range(1, self.order + 1):
                deeper = self.longer[node, part[self.order - k:self.order - k + n]]
                alive = deeper >= 0 if alive is None else alive & (deeper >= 0)
                node = np.where(alive, deeper, node)
            cost = self.bits[node, part[self.order:]]
            # gaps between texts cost nothing
            owner = np.searchsorted(ends, np.arange(start, start + n), side="right")
            cost[np.arange(start, start + n) >= (ends - len(_GAP))[owner]] = 0
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[first]] += np.add.reduceat(cost, first, axis=0, dtype=np.float64)
        return out


def _grams(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``n`` bytes, packed into integers in order, with their counts."""
    if len(data) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = np.zeros(len(data) - n + 1, np.int64)
    for i in range(n):
        packed = packed << 8 | data[i:len(data) - n + 1 + i]
    return np.unique(packed, return_counts=True)


def _total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ContextTrees:
    """Context trees from a bounded sample of labelled documents.

    At most about ``SAMPLE_DOCS`` documents per language, of up to
    ``SAMPLE_CHARS`` characters, reach the driver; rows without a language or
    text teach nothing. No labelled row at all gives a model without languages.
    """
    usable = (labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
              .where(F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= SAMPLE_CHARS)))
    samples: dict[str, list[bytes]] = {}
    for row in sampled(usable, "key", SAMPLE_DOCS, "lang").select("lang", F.lower("text").alias("t")).toLocalIterator():
        samples.setdefault(row.lang, []).append(row.t.encode())
    return ContextTrees({k: sorted(v) for k, v in samples.items()})


def identifier(spark, model: ContextTrees) -> Callable[[str], "F.Column"]:
    """A column function ``text -> struct(lang, score, bits_per_byte)``."""
    bounded_batches(spark)
    trees_of = shared(spark, model)

    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        trees = trees_of()
        data = text_bytes(texts)
        letter = has_letter.to_numpy(zero_copy_only=False).astype(bool)
        if not trees.languages:
            lang, score = [UNDETERMINED] * len(data), np.zeros(len(data))
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(score)],
                                              ["lang", "score", "bits_per_byte"])
        bits = trees.code_lengths(data)
        best = bits.argmin(1)
        least = bits[np.arange(len(data)), best]
        share = 1 / np.exp2(-np.minimum(bits - least[:, None], 1000)).sum(1)
        return pa.StructArray.from_arrays([
            pa.array([trees.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letter)], pa.string()),
            pa.array(np.where(letter, share, 0.0)),
            pa.array(least / np.maximum([len(b) for b in data], 1))], ["lang", "score", "bits_per_byte"])

    run = F.arrow_udf(identify, "lang string, score double, bits_per_byte double").asNondeterministic()
    return lambda text: run(F.lower(F.coalesce(F.col(text), F.lit(""))),
                            F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def identify_language(docs: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` of each whole text.

    ``score`` is the share of the chosen language in the probability that all
    languages give the text. A null text, or one without a letter, is ``und``
    with score 0. Columns of these names that ``docs`` already has are replaced;
    an empty table gives an empty result.
    """
    found = identifier(docs.sparkSession, model)(text)
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"),
                          "bits_per_byte": F.col("_found.bits_per_byte")}).drop("_found"))


# Raw bytes take 8 bits; bytes unknown to every language pay escapes on top. Texts above this are in none of them.
FOREIGN_BITS = 9.0


def keep_known_languages(docs: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """The documents written in one of the model's languages, with their columns unchanged.

    Rejected: texts that are null or have no letter, and texts that take over
    ``FOREIGN_BITS`` bits a byte even in the language that fits them best.
    """
    found = identifier(docs.sparkSession, model)(text)
    return (docs.withColumn("_found", found)
            .where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.bits_per_byte") <= FOREIGN_BITS))
            .drop("_found"))
