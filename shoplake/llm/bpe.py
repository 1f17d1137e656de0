"""Byte-pair encoding and decoding with a published vocabulary.

Byte-pair encoding applies its merges in order of rank, again and again, over a
piece of text. The encoder here finds the same tokens from left to right. An
Aho-Corasick automaton over the vocabulary gives the longest token that starts
at each byte. A token may follow another only if the pair is compatible: if
encoding the two side by side would not merge across their border. Where the
longest token does not fit, the next shorter one is tried, and where none does,
the last token is taken back. Every position fails at most once, so the time is
linear in the length of the piece.

Decoding copies bytes: each token's bytes lie in one table at a known offset.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bounded_batches, shared

# How byte-level vocabularies cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters, digits and white space up to U+024F. Texts without later characters are cut with these
# by the standard library, which is twice as fast.
_LATIN = {kind: "".join(chr(i) for i in range(0x250) if unicodedata.category(chr(i))[0] == kind) for kind in "LN"}
_SPACE = "\\t-\\r \\x85\\xa0"
LATIN_PIECES = (PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{_SPACE}{_LATIN['L']}{_LATIN['N']}]")
                .replace(r"\p{L}", f"[{_LATIN['L']}]").replace(r"\p{N}", f"[{_LATIN['N']}]")
                .replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
# Pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 100_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        letters = _byte_letters()
        model = spec["model"]
        ids = {bytes(letters[c] for c in token): n for token, n in model["vocab"].items()
               if all(c in letters for c in token)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = [tuple(bytes(letters[c] for c in part) for part in m) for m in merges]
        self.ids = ids
        # token -> rank of the merge that makes it (single bytes: -1) and its two parts
        self.rank = {t: -1 for t in ids if len(t) == 1}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.merge_rank = {}
        for n, (a, b) in enumerate(merges):
            self.merge_rank.setdefault((a, b), n)
            if a + b not in self.rank:
                self.rank[a + b], self.parts[a + b] = n, (a, b)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        table = {n: t for t, n in ids.items()} | {n: t.encode() for t, n in self.special.items()}
        size = max(table) + 1
        lengths = np.array([len(table.get(n, b"")) for n in range(size)])
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.table = np.frombuffer(b"".join(table.get(n, b"") for n in range(size)), np.uint8)
        self.known: dict[str, bytes] | None = None

    def _prepare(self) -> None:
        """What only the encoder needs; made in each worker that encodes."""
        self.pieces, self.latin_pieces = regex.compile(PIECES), re.compile(LATIN_PIECES)
        self.beyond_latin = re.compile("[^\x00-\u024f]")
        self.marks = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))) \
            if self.special else None
        self.longest = ahocorasick.Automaton()
        for token in self.parts:
            self.longest.add_word(token.decode("latin-1"), len(token))
        self.longest.make_automaton()
        self.known = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def __getstate__(self) -> dict:
        made = ("pieces", "latin_pieces", "beyond_latin", "marks", "longest", "fits")
        return {k: v for k, v in self.__dict__.items() if k not in made} | {"known": None}

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` from single bytes leaves exactly these two tokens.

        Undoes the merges of both, latest first. While both sides are apart, a
        merge across the border wins if it ranks before the next merge that was
        made on either side.
        """
        rank, parts, cross = self.rank, self.parts, self.merge_rank
        before = sys.maxsize
        while True:
            if cross.get((left, right), sys.maxsize) < before:
                return False
            a, b = rank[left], rank[right]
            if a < 0 and b < 0:
                return True
            # of equal ranks the left one was merged first
            if a > b:
                before, left = a, parts[left][1]
            else:
                before, right = b + 1, parts[right][0]

    def encode_piece(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece."""
        rank, fits, n = self.rank, self.fits, len(piece)
        if piece in rank:
            return [piece]
        longest = [1] * n
        for end, size in self.longest.iter(piece.decode("latin-1")):
            longest[end - size + 1] = size  # ends ascend, so the last one is the longest
        tokens: list[bytes] = []
        dead = set()
        at, last = 0, None
        token = piece[:longest[0]]
        while True:
            end = at + len(token)
            if last is None or end in dead:
                ok = end not in dead
            else:
                ok = fits.get((last, token))
                if ok is None:
                    ok = fits[last, token] = self.compatible(last, token)
            if ok:
                tokens.append(token)
                if end == n:
                    return tokens
                at, last = end, token
                token = piece[at:at + longest[at]]
                continue
            token = token[:-1]
            while token and token not in rank:
                token = token[:-1]
            while not token:  # nothing fits here: take the last token back and shorten it
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                last = tokens[-1] if tokens else None
                token = token[:-1]
                while token and token not in rank:
                    token = token[:-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.known is None:
            self._prepare()
        if self.marks is None:
            return self._encode_plain(text)
        out, start = [], 0
        for m in self.marks.finditer(text):
            out += [self._encode_plain(text[start:m.start()]), self.special[m[0]].to_bytes(4, "little")]
            start = m.end()
        return b"".join([*out, self._encode_plain(text[start:] if start else text)])

    def _encode_plain(self, text: str) -> bytes:
        known = self.known
        pieces = (self.pieces if self.beyond_latin.search(text) else self.latin_pieces).findall(text)
        if len(known) > REMEMBERED or len(self.fits) > REMEMBERED:
            known.clear()
            self.fits.clear()
        ids = self.ids
        for piece in set(pieces).difference(known):
            known[piece] = b"".join([ids[t].to_bytes(4, "little") for t in self.encode_piece(piece.encode())])
        return b"".join([known[p] for p in pieces])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        n = np.frombuffer(ids, "<u4")
        start, size = self.offsets[n], self.offsets[n + 1] - self.offsets[n]
        out = np.cumsum(size) - size
        return self.table[np.arange(size.sum()) + np.repeat(start - out, size)].tobytes()


def encode_texts(docs: DataFrame, codec: BytePairCodec, text: str = "text", into: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in the binary column ``into``.

    Ids are packed as little-endian unsigned 32-bit integers, four bytes a
    token, ready for ``numpy.frombuffer``. Special tokens written in a text
    become their ids. Null texts are encoded as empty ones, which have no
    tokens. A column named ``into`` is replaced; an empty table stays empty.

    With ``decoded`` the text that the ids stand for goes into that column, by
    the same workers and without passing the ids on first.
    """
    bounded_batches(docs.sparkSession)
    codec_of = shared(docs.sparkSession, codec)

    def run(texts: pa.Array) -> pa.Array:
        encode = codec_of().encode
        return pa.array([encode(t or "") for t in texts.to_pylist()], pa.binary())

    def both(texts: pa.Array) -> pa.Array:
        ids, decode = run(texts), codec_of().decode
        back = pa.array([decode(x).decode("utf-8", "replace") for x in ids.to_pylist()], pa.string())
        return pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    if decoded is None:
        return docs.withColumn(into, F.arrow_udf(run, "binary").asNondeterministic()(text))
    coded = docs.withColumn(into, F.arrow_udf(both, "ids binary, text string").asNondeterministic()(text))
    return coded.withColumns({decoded: F.col(into).text, into: F.col(into).ids})


def decode_ids(docs: DataFrame, codec: BytePairCodec, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each packed column of token ids in column ``into``.

    Bytes that are not valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    codec_of = shared(docs.sparkSession, codec)

    def run(packed: pa.Array) -> pa.Array:
        decode = codec_of().decode
        return pa.array([decode(x or b"").decode("utf-8", "replace") for x in packed.to_pylist()], pa.string())

    return docs.withColumn(into, F.arrow_udf(run, "string").asNondeterministic()(ids))
