"""Near duplicates, components and benchmark passages against brute force, on texts made up for the tests."""

import random

import numpy as np
import xxhash

from shoplake.llm import decontaminate, near_dup
from shoplake.llm.components import connected_components


def prose(seed, n=120):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(n))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick\tbrown  fox the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).lower(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_dup.simhash(" ".join(words).encode()) % 2**64 == want
    assert near_dup.simhash(b" \t\n") == 0
    assert near_dup.simhash(b"One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_links_match_brute_force(rows, monkeypatch):
    monkeypatch.setattr(near_dup, "LIST_BLOCK", 7)  # so that long lists are compared in blocks
    chance = random.Random(5)
    prints = {chance.getrandbits(64) for _ in range(20)}
    for _ in range(120):  # chains and clusters
        prints.add(chance.choice(sorted(prints)) ^ sum({1 << chance.randrange(64) for _ in range(chance.randint(1, 3))}))
    signed = [int(np.array(p, np.uint64).view(np.int64)) for p in prints]
    links = near_dup.fingerprint_links(rows("fp long", *[(p,) for p in signed]))
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = smallest_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {p: got.get(p, p) for p in signed} == want


def test_components_of_chains_stars_and_cycles(rows):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 71), (71, 72), (72, 70), (9, 9)]
    got = {r.node: r.root for r in connected_components(rows("u long, v long", *links)).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 70: 70, 71: 70, 72: 70}


def test_near_duplicate_groups_and_odd_rows(rows):
    text = prose(1, 400)
    docs = rows("doc_id long, text string, fp string, component_id string", (4, text, "a", "b"), (2, text.upper(), "a", "b"),
                (9, text + " end", "a", "b"), (7, prose(2), "a", "b"), (8, None, "a", "b"), (3, " ", "a", "b"),
                (None, text, "a", "b"), (5, "word " * 50_000, "a", "b"), (5, "word " * 50_000, "a", "b"))
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicate_groups(docs).collect()}
    assert got == {4: 2, 2: 2, 9: 2, None: 2, 7: 7, 8: 3, 3: 3, 5: 5}
    kept = near_dup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 5, 7]
    assert near_dup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_leaks_are_found_where_they_are_and_clean_texts_stay(rows):
    item, other = prose(10, 50), prose(11, 30)
    edited = item.split()
    edited[0] = "changed"
    docs = rows("doc_id long, text string, item_id string", (1, f"{prose(12)} {item.upper()}! {prose(13)}", "x"),
                (2, f"{other}, {prose(14)} {item}", "x"), (3, " ".join(edited), "x"), (4, prose(15), "x"),
                (5, " ".join(item.split()[:25]), "x"), (6, None, "x"), (7, "", "x"), (None, other, "x"), (8, "a b c d", "x"))
    bench = rows("item_id long, text string", (1, item), (1, item), (2, other), (3, None), (4, "a b c d"), (5, ""))
    got = {(r.doc_id, r.item_id): r.start for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {(1, 1): 120, (2, 1): 150, (2, 2): 0, (3, 1): 0, (None, 2): 0}
    kept = decontaminate.drop_leaked(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8}
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0
    assert decontaminate.drop_leaked(docs, bench.limit(0)).count() == 9
