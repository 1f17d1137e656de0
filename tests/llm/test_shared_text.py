"""Phrases, similar documents and the tree of turns against brute force, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm import collocations, jaccard_join, prefix_trie

from .test_duplicates_and_leaks import prose, smallest_reachable


def grams(text, n=4):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("classes", [jaccard_join.CLASSES, ((1, 2), (4, 3)), ((0, 3),)])
def test_similar_documents_match_brute_force(rows, monkeypatch, classes):
    monkeypatch.setattr(jaccard_join, "CLASSES", classes)  # so that few documents make n-grams frequent
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 500)  # and lists are cut into blocks
    chance = random.Random(7)
    texts = [prose(i, chance.choice([3, 6, 9, 30, 60, 120])) for i in range(12)]
    for _ in range(90):  # edited copies of texts and of edited copies
        words = chance.choice(texts).split()
        for _ in range(chance.randint(0, 2)):
            words[chance.randrange(len(words))] = prose(chance.random(), 1)
        texts.append(" ".join(words[chance.randint(0, 1):]))
    docs = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(rows("doc_id long, text string", *docs)).collect()}
    sets = {i: grams(t) for i, t in docs}
    want = smallest_reachable(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_similar_documents_with_odd_rows(rows):
    text = prose(3, 80)
    docs = rows("doc_id long, text string, set_id string, n string", (5, text, "", ""), (2, text.upper(), "", ""),
                (2, text.upper(), "", ""), (None, text, "", ""), (None, None, "", ""), (7, None, "", ""), (8, " \t", "", ""),
                (9, "One two", "", ""), (3, "one\vtwo", "", ""), (4, "word " * 50_000, "", ""))
    got = jaccard_join.similar_documents(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(5, 77, 2), (2, 77, 2), (2, 77, 2), (None, 77, 2), (None, 0, None), (7, 0, 7), (8, 0, 8), (9, 1, 3), (3, 1, 3),
         (4, 1, 4)], key=str)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def best_phrases(docs, least, per_language):
    f, n, out = defaultdict(Counter), Counter(), set()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in f.items():
        longer = Counter()
        for p in [p for p, a in c.items() if a >= least]:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], c[p])
        found = []
        for p, a in c.items():
            if len(p) > 1 and a >= least and 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:per_language])}
    return out


def test_phrases_match_brute_force(rows, monkeypatch):
    monkeypatch.setattr(collocations, "HEAP_BYTES", 3000)
    chance = random.Random(3)
    vocabulary = ["Zeit", "der", "the", "of", "é", "É", "x", "No", "new", "york", "city"]
    docs = [(chance.choice(["en", "de", None]), "".join(
        chance.choice(vocabulary[:3 + i % 9]) + chance.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " new york city "])
        for _ in range(60))) for i in range(150)] + [("en", None), ("fr", ""), ("en", "?! ,"), ("en", "long " * 30_000)]
    got = collocations.collocations(rows("lang string, text string", *docs), per_language=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in got.collect()]
    want = best_phrases(docs, 30, 40)
    assert len(got) == len(want) > 60 and set(got) == want


def test_phrases_of_an_empty_table(rows):
    assert collocations.collocations(rows("lang string, text string, phrase int").limit(0)).count() == 0


def tree(talks):
    members = defaultdict(list)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[talks[conv][:d]].append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        out.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                 sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_of_turns_matches_brute_force(rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 10)  # so that ids are joined in pieces
    chance = random.Random(11)
    talks = {i: tuple((chance.choice("ab"), chance.choice(["", "x", "long é"])) for _ in range(chance.randint(0, 5)))
             for i in range(300)}
    deep = tuple(("a", str(i)) for i in range(150))  # long ones that part late
    talks |= {1000: deep, 1001: deep + (("b", "end"),), 1002: deep[:149] + (("b", ""),), 1003: deep, 1004: deep[:40]}
    made = rows("id long, turns array<struct<role:string,text:string>>", *[(k, list(v)) for k, v in talks.items()])
    got = [tuple(r) for r in prefix_trie.prefix_tree(made, "id").collect()]
    assert len(got) == len(set(got)) and set(got) == tree(talks)


def test_tree_of_odd_turns(rows):
    turns = rows("conv_id long, turn int, role string, text string, path string", (1, None, "user", "b", ""),
                 (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 1, None, None, ""), (2, None, "user", "b", ""),
                 (None, 0, "user", "a", ""))
    ordered = prefix_trie.ordered_turns(turns)
    talks = {r.conv_id: tuple(map(tuple, r.turns)) for r in ordered.collect()}
    assert talks == {1: (("user", "b"), ("user", "a"), ("user", "a")), 2: (("user", "b"), ("", ""))}
    assert {tuple(r) for r in prefix_trie.prefix_tree(ordered).collect()} == tree(talks)
    assert prefix_trie.prefix_tree(ordered.limit(0)).count() == 0
