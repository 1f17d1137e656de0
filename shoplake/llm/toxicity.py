"""Toxicity of whole texts from abusive terms, their misspellings and their context.

The lexicon is a trie of terms: a short list of common insults, plus the words
that labelled toxic documents use far more often than chance allows. The
Levenshtein automata of all terms are intersected with the trie into one
deterministic automaton, which accepts every word within one edit of a term
(terms under ``FUZZY_LENGTH`` letters: only the term itself). All words of a
batch run through it together, one table lookup per letter.

A term can be quoted rather than aimed at somebody. Each hit is therefore
judged in a window around it: quotation marks and verbs of reporting speak for
a quotation, words of address for abuse. A logistic regression over these
three sums gives the probability; its weights start from plain expectations
and follow the labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, fit_logistic, remainder, sampled, shared, sigmoid, unused_name

# Common insults in the languages the corpora are written in.
INSULTS = """
asshole bastard bitch clown coward creep cretin disgusting dumbass filthy freak garbage idiot imbecile jerk loser
lowlife moron pathetic pig retard scum scumbag slut stupid trash twat ugly vermin worthless
abschaum arschloch dummkopf idioten versager
connard imbécile salaud crétin
basura cabrón estúpido imbécil
""".split()
REPORTING = frozenset("""
said says called calls wrote writes quote quoted quotes word term insult slur means reported
sagte nannte schrieb zitat wort dit appelé écrit citation mot dijo llamó escribió cita palabra
""".split())
ADDRESS = frozenset("you your youre yourself u ur du dich dein ihr tu toi te vous votre tú eres usted".split())
# Bounds of the training sample (labelled documents) and of the terms learned from it.
SAMPLE_DOCS = 12_000
LEARNED_TERMS = 1000
# A learned term occurs in at least this many toxic documents.
TERM_DOCS = 4
FUZZY_LENGTH = 5
WINDOW = 100
MISSPELLED = 0.7
# Expected weights of aimed, quoted and addressed hits, and the bias.
PRIOR = np.array([2.0, 0.3, 1.0, -2.5])
THRESHOLD = 0.7
# Characters looked at in one go, which bounds what a batch of long texts takes.
CHARACTERS = 1 << 20
_MARKS = ".,;:!?¡¿…\"'()“”„‘’‚«»‹›"
# Whether a character belongs to a word. Characters from the last one on, such as emoji, don't.
_IN_WORD = np.array([chr(c).isalnum() or chr(c) in "$@" for c in range(0xFFFF)] + [False])


def code_points(text: str) -> np.ndarray:
    """The number of each character, at most that of the last one known."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), len(_IN_WORD) - 1).astype(np.uint16)


class FuzzyLexicon:
    """Deterministic automaton of all words within one edit of a lexicon term."""

    def __init__(self, terms: set[str]):
        words = sorted({tuple(code_points(t.lower()).tolist()) for t in terms if t})
        children, final = [{}], [0]
        for w in words:
            node = 0
            for b in w:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    final.append(0)
                node = children[node][b]
            final[node] = len(w)
        letters = sorted({b for w in words for b in w})
        self.classes = np.zeros(len(_IN_WORD), np.int32)
        self.classes[letters] = np.arange(1, len(letters) + 1)
        self.longest = max(map(len, words), default=0) + 1

        def closed(edits: dict[int, int]) -> tuple:
            # a letter of the term may be missing from the word
            for node, e in list(edits.items()):
                if e == 0:
                    for child in children[node].values():
                        edits.setdefault(child, 1)
            return tuple(sorted(edits.items()))

        def after(state: tuple, letter: int | None) -> tuple:
            edits: dict[int, int] = {}
            for node, e in state:
                if letter in children[node]:
                    child = children[node][letter]
                    edits[child] = min(e, edits.get(child, 1))
                if e == 0:
                    for other in (node, *children[node].values()):
                        edits.setdefault(other, 1)
            return closed(edits)

        states, todo, moves = {(): 0, closed({0: 0}): 1}, [closed({0: 0})], {}
        while todo:
            state = todo.pop()
            for k, letter in enumerate([None, *letters]):
                to = after(state, letter)
                if to not in states:
                    states[to] = len(states)
                    todo.append(to)
                moves[states[state], k] = states[to]
        self.next = np.zeros((len(states), len(letters) + 1), np.int32)
        for (state, k), to in moves.items():
            self.next[state, k] = to
        # 2: a term itself, 1: a misspelling, 0: neither
        self.accepts = np.zeros(len(states), np.int8)
        for state, n in states.items():
            self.accepts[n] = max([0, *(2 if e == 0 else int(final[node] >= FUZZY_LENGTH)
                                        for node, e in state if final[node])])

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and kind (2: term, 1: misspelling) of every hit in the code points of a lower-case text."""
        edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        fits = (end - start <= self.longest) & (end - start > 1)
        start, end = start[fits], end[fits]
        at, state, found = start.copy(), np.ones(len(start), np.int32), []
        while len(at):
            state = self.next[state, self.classes[data[at]]]
            at = at + 1
            over = at == end
            hit = over & (self.accepts[state] > 0)
            if hit.any():
                found.append((start[hit], end[hit], self.accepts[state[hit]]))
            alive = ~over & (state > 0)
            start, end, at, state = start[alive], end[alive], at[alive], state[alive]
        if not found:
            return np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0, np.int8)
        return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class ToxicityModel:
    """A lexicon, the ordinary words that only look like its misspellings, and the weights."""

    lexicon: FuzzyLexicon
    ordinary: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: PRIOR)

    def hits(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        """Text number, word, kind and offset of each hit that is not an ordinary word."""
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        done = 0
        while done < len(texts):
            upto = max(done + 1, int(np.searchsorted(first, first[done] + CHARACTERS, side="right")) - 1)
            start, end, kind = self.lexicon.find(code_points("\0".join(texts[done:upto])))
            start, end = start + first[done], end + first[done]
            owner = np.searchsorted(first, start, side="right") - 1
            for n, a, b, k in zip(owner, start - first[owner], end - first[owner], kind):
                word = texts[n][a:b]
                if k == 2 or word not in self.ordinary:
                    yield int(n), word, int(k), int(a)
            done = upto

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text the weight of its hits: aimed, quoted, and with a word of address near them."""
        out = np.zeros((len(texts), 3))
        for n, word, kind, at in self.hits(texts):
            before = texts[n][max(0, at - WINDOW):at]
            after = texts[n][at + len(word):at + len(word) + WINDOW]
            # words cut off by the window's ends don't count
            before = before.partition(" ")[2] if at > WINDOW else before
            after = after.rpartition(" ")[0] if at + len(word) + WINDOW < len(texts[n]) else after
            near = {w.strip(_MARKS) for w in f"{before} {after}".split()}
            quoted = (before.count('"') % 2 == 1 and '"' in after
                      or before.rfind("“") > before.rfind("”") or before.rfind("«") > before.rfind("»"))
            weight = 1.0 if kind == 2 else MISSPELLED
            out[n, 1 if quoted or near & REPORTING and not near & ADDRESS else 0] += weight
            out[n, 2] += weight * (not quoted and bool(near & ADDRESS))
        return np.minimum(out, 5)

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def _plain(texts: pa.Array) -> list[str]:
    return [t or "" for t in texts.to_pylist()]


def _learned_terms(labelled: DataFrame) -> set[str]:
    """Words that occur in toxic documents far more often than chance allows among so many words.

    What counts is how many documents use a word. Uses after the same word are
    those of one document, so that the copies of a few toxic documents don't
    turn all of their words into insults. At most about one learned term in a
    hundred is due to chance; this bar falls with the number of terms found, so
    that the terms of rarer languages pass it too.
    """
    n, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return set()
    base = toxic / n
    words = labelled.select("key", "toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}$@]+").alias("words"))
    uses = words.select(F.struct("key", "toxic").alias("doc"), F.explode(F.transform(
        "words", lambda word, i: F.struct(word.alias("word"), F.get("words", i - 1).alias("before")))).alias("use"))
    counts = (uses.where(F.length("use.word") >= 3).groupBy("use.word", "use.before").agg(F.min("doc").alias("doc"))
              .select("word", "doc").distinct()
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("doc.toxic").alias("k")).where(F.col("n") >= TERM_DOCS))
    share = F.col("k") / F.col("n")
    surprise = F.col("n") * (share * F.log(share / base) + F.when(
        share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    strong = (F.col("k") >= TERM_DOCS) & (share > max(0.8, base))
    tested, found = counts.agg(F.count("*"), F.sort_array(F.collect_list(F.when(
        strong & (surprise > math.log(100)), F.struct(surprise.alias("surprise"), "word"))), asc=False)).first()
    passing = [i for i, r in enumerate(found, 1) if r.surprise > math.log(100 * tested / i)]
    return {r.word for r in found[:max(passing, default=0)][:LEARNED_TERMS]}


def _with_vocabulary(rows: DataFrame) -> ToxicityModel:
    """A model with the terms and the ordinary words that labelled documents teach."""
    model = ToxicityModel(FuzzyLexicon(set(INSULTS) | _learned_terms(rows)))
    model_of = shared(rows.sparkSession, model)

    def misspellings(texts: pa.Array) -> pa.Array:
        texts = _plain(texts)
        words = [set() for _ in texts]
        for n, word, kind, _ in model_of().hits(texts):
            if kind == 1:
                words[n].add(word)
        return pa.array([sorted(w) for w in words], pa.list_(pa.string()))

    found = rows.where("toxic = 0").select(
        F.explode(F.arrow_udf(misspellings, "array<string>")(F.lower("text"))).alias("word")).distinct()
    return ToxicityModel(model.lexicon, frozenset(r.word for r in found.collect()))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """A model from a bounded sample (about ``SAMPLE_DOCS``) of the labelled documents.

    The whole sample teaches the lexicon and the ordinary words. The weights
    must show what hits are worth in unseen texts, so they are fitted to one
    half with the words that the other half teaches. Rows without a text or
    label teach nothing; with no rows at all the built-in terms and expected
    weights remain.
    """
    bounded_batches(docs.sparkSession)
    marks = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("toxic")))
    rows = (sampled(marks, "key", SAMPLE_DOCS)
            .join(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col(text).isNotNull()), "key")
            .withColumn("half", remainder("key", 2)).persist())
    try:
        model = _with_vocabulary(rows)
        model_of = shared(docs.sparkSession, _with_vocabulary(rows.where("half = 0")))

        def features(texts: pa.Array) -> pa.Array:
            return pa.array(list(model_of().features(_plain(texts))), pa.list_(pa.float64()))

        seen = rows.where("half = 1").select(
            "toxic", F.arrow_udf(features, "array<double>")(F.lower("text")).alias("x")).collect()
    finally:
        rows.unpersist()
    if seen:
        model.weights = fit_logistic(np.array([r.x for r in seen]), np.array([r.toxic for r in seen]), PRIOR)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each whole text is toxic in column ``into``.

    Null and empty texts get that of a text without any abusive term. A column
    named ``into`` is replaced; an empty table stays empty.
    """
    bounded_batches(docs.sparkSession)
    model_of = shared(docs.sparkSession, model)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model_of().scores(_plain(texts)), pa.float64())

    return docs.withColumn(into, F.arrow_udf(run, "double").asNondeterministic()(F.lower(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    score = unused_name(docs)
    return score_toxicity(docs, model, text, score).where(F.col(score) < threshold).drop(score)
