"""Language identification, toxicity and licence notices on small tables made up for the tests."""

import random

import numpy as np
import pytest

from shoplake.llm import language_id, license_scan, toxicity

WORDS = {"en": "the of and to in is that was with for it on by this from".split(),
         "de": "der die und das nicht ist ein für mit über auf dem von ähnlich".split(),
         "fr": "le la et les des une est que dans été être où ça pour".split()}


def sentence(lang, seed, n=30):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def trees():
    return language_id.ContextTrees({k: [sentence(k, i).encode() for i in range(40)] for k in WORDS})


def test_languages_of_unseen_texts(rows, trees):
    docs = rows("doc_id long, text string", *[(i, sentence(k, 100 + i)) for i, k in enumerate(["en", "de", "fr"] * 5)])
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, trees).collect()}
    assert got == {i: k for i, k in enumerate(["en", "de", "fr"] * 5)}


def test_code_length_is_that_of_the_escapes_and_counts():
    trees = language_id.ContextTrees({"x": [b"ab" * 50]}, order=1)
    data = trees.code_lengths([b"ab" * 20, b"", b"zz"])[:, 0]
    assert data[0] < 12 and data[1] == 0 and data[2] > 16


def test_long_texts_are_scored_whole(trees, monkeypatch):
    texts = [sentence("en", i, 200).encode() for i in range(5)] + [b""]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language_id, "_WINDOW", 101)
    assert np.allclose(whole, trees.code_lengths(texts), rtol=1e-5)


def test_odd_rows_and_clashing_columns(rows, trees):
    docs = rows("doc_id long, text string, lang_pred string, score string", (1, None, "x", "y"), (2, "", "x", "y"),
                (3, "123 !!", "x", "y"), (None, sentence("en", 1), "x", "y"), (None, sentence("en", 1), "x", "y"))
    got = language_id.identify_language(docs, trees)
    assert sorted(got.columns) == sorted(["doc_id", "text", "lang_pred", "score", "bits_per_byte"])
    assert sorted((r.lang_pred, r.score > 0.9) for r in got.collect()) == [("en", True)] * 2 + [("und", False)] * 3
    kept = language_id.keep_known_languages(docs, trees)
    assert kept.columns == docs.columns and kept.count() == 2
    assert language_id.identify_language(docs.limit(0), trees).count() == 0


def test_text_of_an_unknown_script_is_rejected(rows, trees):
    assert language_id.keep_known_languages(rows("text string", ("これは日本語の文章です。" * 5,)), trees).count() == 0


def test_no_labelled_row_gives_undetermined(rows):
    docs = rows("doc_id long, text string, lang string", (1, "some text", None))
    model = language_id.train(docs)
    assert language_id.identify_language(docs, model).first().lang_pred == language_id.UNDETERMINED


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_exactly_the_words_within_one_edit():
    terms, chance = {"idiot", "moron", "scum", "trash"}, random.Random(3)
    lexicon = toxicity.FuzzyLexicon(terms)
    words = {"".join(chance.choices("idotmrnascuh", k=chance.randint(3, 6))) for _ in range(3000)}
    for t in terms:
        for _ in range(40):
            i = chance.randint(0, len(t))
            words |= {t[:i] + t[i + 1:], t[:i] + "x" + t[i:], t[:i] + "x" + t[i + 1:], t}
    words = sorted(w for w in words if len(w) > 1)
    text = " ".join(words)
    got = {text[a:b]: int(k) for a, b, k in zip(*lexicon.find(toxicity.code_points(text)))}
    want = {w: 2 if w in terms else 1 for w in words
            if w in terms or any(len(t) >= toxicity.FUZZY_LENGTH and edit_distance(w, t) == 1 for t in terms)}
    assert got == want


def test_terms_are_found_beside_any_mark_and_in_long_batches(monkeypatch):
    monkeypatch.setattr(toxicity, "CHARACTERS", 30)
    model = toxicity.ToxicityModel(toxicity.FuzzyLexicon({"idiot", "imbécil", "débile"}))
    texts = ["“idiot”", "", "an idiot… and more, much longer than one step", "the idiot’s", "¡imbécil!", "debile", "idiot🙂", "fine"]
    assert sorted((n, word, at) for n, word, _, at in model.hits(texts)) == [
        (0, "idiot", 1), (2, "idiot", 3), (3, "idiot", 4), (4, "imbécil", 1), (5, "debile", 0), (6, "idiot", 0)]


def test_abuse_scores_above_quotation_and_plain_text(rows):
    model = toxicity.ToxicityModel(toxicity.FuzzyLexicon(set(toxicity.INSULTS)))
    docs = rows("doc_id long, text string, toxicity string", (1, "You are a stupid idiot, you moron.", ""),
                (2, "you stupd moorn idoit, you are a lozer and an idiott", ""),
                (3, 'He wrote "what an idiot" in his report.', ""), (4, "a fine day", ""), (5, None, ""), (6, "", ""))
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(score[1], score[2]) > 0.7 > 0.3 > max(score[k] for k in (3, 4, 5, 6)) and score[5] == score[6]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}


def test_toxicity_learns_terms_that_no_list_has(rows):
    docs, labels = [], []
    for i in range(300):
        bad = i % 5 == 0
        words = [f"word{n}" for n in random.Random(i).choices(range(500), k=30)]
        docs.append((i, " ".join([*words[:i % 20], "blorgh" if bad else "fine", *words[i % 20:]])))
        labels.append((i, int(bad)))
    docs = rows("doc_id long, text string", *docs)
    model = toxicity.train(docs, rows("doc_id long, toxic int", *labels, (None, 1), (1, None)))
    got = toxicity.score_toxicity(docs, model).where("toxicity >= 0.7").collect()
    assert {r.doc_id for r in got} == set(range(0, 300, 5))


def test_toxicity_learns_the_terms_of_a_rare_language(rows):
    # made-up words: one toxic document in ten is in the second language, which has its own terms
    docs, labels = [], []
    for i in range(1000):
        rare, bad, chance = i % 10 == 3, i // 10 % 5 == 0, random.Random(i)
        words = chance.choices([f"{'mot' if rare else 'word'}{n}" for n in range(300)], k=30)
        for term in (["zutrel", "quomba"] if rare else ["blorgh", "snarfel"]) if bad else []:
            words.insert(chance.randrange(30), term)
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, labels = rows("doc_id long, text string", *docs), rows("doc_id long, toxic int", *labels)
    # the terms of the rare language are in 7 of the documents learned from
    model = toxicity.train(docs, labels.where("doc_id % 10 != 3 or doc_id < 320"))
    got = toxicity.score_toxicity(docs, model).where("toxicity >= 0.7").collect()
    assert {r.doc_id for r in got} == {i for i in range(1000) if i // 10 % 5 == 0}


def test_toxicity_without_labels_or_documents(rows):
    docs, labels = rows("doc_id long, text string", (1, "x")), rows("doc_id long, toxic int", (2, 1))
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).first().toxicity < 0.5
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_license_notices(rows):
    text = "\n".join(["Some words.", "Licensed under the Apache License, Version 2.0.", "",
                      "The license plate was hard to read in the rain.", "All rights reserved."])
    docs = rows("doc_id long, text string, license string", (1, text, "x"), (1, text, "x"), (2, None, "x"), (3, "", "x"),
                (None, "This work is licensed under the GNU General Public License, version 3.", "x"))
    got = sorted((r.doc_id or 0, r.paragraph, r.license) for r in license_scan.find_licenses(docs).collect())
    assert got == [(0, 0, "gpl")] + [(1, 1, "apache")] * 2 + [(1, 4, "proprietary")] * 2
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_every_known_notice_is_found_with_its_family(rows):
    known = [(i, text, family) for i, (family, text) in enumerate(
        (f, t) for f, texts in license_scan.NOTICES.items() for t in texts)]
    docs = rows("doc_id long, text string, family string", *known)
    found = {r.doc_id: r.license for r in license_scan.find_licenses(docs).collect()}
    assert found == {i: family for i, _, family in known}


def test_wrapped_headers_and_unlisted_licences(rows):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software")
    docs = rows("doc_id long, text string", (1, gpl), (2, mit), (3, "Some words.\nAvailable under the EPL-2.0."),
                (4, "Published under the ISC terms."), (5, "This code is released into the Unlicense."),
                (6, "The dog went home\nand slept until the morning."))
    got = sorted((r.doc_id, r.paragraph, r.license) for r in license_scan.find_licenses(docs).collect())
    assert got == [(1, 0, "gpl"), (2, 0, "mit"), (3, 1, "unknown"), (4, 0, "unknown"), (5, 0, "unknown")]


def test_ordinary_sentences_of_few_documents_are_learned_too(rows):
    # made up for the test: sentences worded like notices, in 10 of 1211 documents
    rare = ["Published under the terms of the lease.", "Available under the terms of the tenancy."]
    keys = [5000, 5009, 5011, 5012, 5013, 5024, 5028, 5032, 5033, 5034]
    docs = rows("doc_id long, text string", *[(k, f"The dog number {k} went home.") for k in range(1200)],
                *[(k, rare[i % 2]) for i, k in enumerate(keys)], (6000, "Licensed under the MIT license."))
    assert [(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()] == [(6000, "mit")]


def test_short_notices_without_the_word_license(rows):
    docs = rows("doc_id long, text string", (1, "This page is available under CC BY-SA 4.0."),
                (2, "Some words.\nDistributed under the GNU GPL v3."), (3, "Released under Apache-2.0."),
                (4, "© 2024 Acme Inc."), (5, "Sie kam mit dem Hund und mit der Katze."), (6, "The software was granted a rest."))
    got = {r.doc_id: r.license for r in license_scan.find_licenses(docs).collect()}
    assert got == {1: "cc-by-sa", 2: "gpl", 3: "apache", 4: "unknown"}
