"""Tokens, chat texts, vectors, archives and pages: round trips and brute force on rows made up for the tests."""

import hashlib
import os
import random
from datetime import datetime, timezone

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe, chat_format, exact_topk, web_archive, wrapper_extract

TEXTS = ["", "Hello world", "it's  2 spaces\n\n and tabs\t\t", "<|endoftext|>a<|endoftext|>", "naïve café 中文 🎉 ½ ²", "a" * 5000,
         " " * 300 + "x", "'s 'll I'm", "\r\n\x85\xa0 x", "nächste ÄÖÜ"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_match_the_tokenizers_library(rows, vocabulary):
    chance = random.Random(1)
    texts = TEXTS + ["".join(chance.choices("abcdeéß ingther\n'sth 019中", k=chance.randint(0, 60))) for _ in range(3000)]
    docs = rows("doc_id long, text string, ids string", *[(i, t, "") for i, t in enumerate(texts)], (None, None, ""))
    codec = bpe.BytePairCodec(vocabulary)
    coded = bpe.decode_ids(bpe.encode_texts(docs, codec), codec).collect()
    want = Tokenizer.from_file(vocabulary).encode_batch([r.text or "" for r in coded], add_special_tokens=False)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in coded] == [e.ids for e in want]
    assert [r.decoded for r in coded] == [r.text or "" for r in coded]
    assert bpe.encode_texts(docs.limit(0), codec).count() == 0
    both = bpe.encode_texts(docs, codec, decoded="text")
    assert both.columns == docs.columns and [(r.ids, r.text) for r in both.collect()] == [(r.ids, r.decoded) for r in coded]


def test_final_messages_follow_edits_and_regenerations(rows):
    events = rows("conv_id long, seq long, message_id long, event string, role string, text string",
                  (1, 5, 2, "delta", "assistant", "wrong"), (1, 1, 1, "delta", "user", "Hi "), (1, 2, 1, "delta", "user", "there"),
                  (1, 6, 2, "regenerate", None, None), (1, 8, 2, "delta", None, "lo"), (1, 7, 2, "delta", None, "Hel"),
                  (1, 9, 3, "delta", "user", "old"), (1, 10, 3, "edit", None, "new"), (1, 11, 3, "delta", None, None),
                  (None, None, 1, "delta", None, "alone"))
    got = {(r.conv_id, r.message_id): (r.role, r.text) for r in chat_format.final_messages(events).collect()}
    assert got == {(1, 1): ("user", "Hi there"), (1, 2): ("assistant", "Hello"), (1, 3): ("user", "new"), (None, 1): ("", "alone")}


def test_rendered_turns_read_back_unchanged(rows):
    texts = ["plain", "", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> <\\\\s> </s>[INST] ok [/INST]", "$1 \\ \\\\ <<SYS>>", "ends\n"]
    messages = rows("conv_id long, place long, message_id long, role string, text string",
                    *[(c, i, i, "assistant" if i % 2 else "user", t) for c in (1, 2) for i, t in enumerate(texts[c - 1:])])
    for r in chat_format.render(messages).withColumns({"turns": chat_format.read_turns(),
                                                       "loss": chat_format.trained_text()}).collect():
        assert [t.text for t in r.turns] == texts[r.conv_id - 1:]
        assert r.loss == "".join(texts[r.conv_id - 1:][1::2])
        assert r.formatted.count("<|im_start|>") == len(r.turns) == r.formatted.count("<|im_end|>")
    assert chat_format.render(messages.limit(0)).count() == 0


def test_top_k_matches_brute_force(rows, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", 5)
    chance = random.Random(2)
    vectors = {i: [chance.choice([0, 0, -2, 1, 3]) for _ in range(6)] for i in range(150)}
    vectors |= {i: [1] * 6 for i in range(150, 200)}  # ties
    table = rows("vec_id long, vector array<long>, score string", *[(i, v, "") for i, v in vectors.items()],
                 (None, [9] * 6, ""), (900, None, ""), (901, [9, None], ""))
    got = exact_topk.exact_top_k(table.where("vec_id % 10 = 0").unionByName(table.where("vec_id = 20")), table, 5).collect()
    for q in range(0, 200, 10):
        dot = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        want = sorted(dot, key=lambda i: (-dot[i], i))[:5]
        assert [(r.rank, r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == [
            (n + 1, i, dot[i]) for n, i in enumerate(want)]
    assert exact_topk.exact_top_k(table.limit(0), table, 5).count() == 0
    assert exact_topk.exact_top_k(table.where("vec_id = 1"), table.where("vec_id < 3"), 5).count() == 2


def test_archive_round_trip(rows, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    pages = [(i, f"https://Www.Example.org:80/a b?{i % 7}", big if i % 4 == 0 else f"<p>{i}</p>") for i in range(60)]
    pages += [(100, None, None), (101, "no address", ""), (102, None, big + "x")]
    table = rows("page_id long, url string, html string, digest string", *[(*p, "") for p in pages])
    folder = f"file://{tmp_path}"
    index = web_archive.build_index(web_archive.write_archives(table, folder), folder)
    got = {r.page_id: r for r in web_archive.read_records(web_archive.lookup(table, index, folder), folder).collect()}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, text in pages:
        data, r = (text or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        copied = text == big and page_id != 56
        assert (r.record_type, r.refers_to) == (("revisit", 56) if copied else ("response", None))
        assert r.payload == (None if copied else data)
    one = web_archive.lookup(rows("url string", ("http://www.example.org:80/a%20b?3",), ("http://nowhere/",)), index, folder)
    assert {r.page_id for r in one.collect()} == {i for i in range(60) if i % 7 == 3}
    assert web_archive.write_archives(table.limit(0), folder).count() == 0
    assert len({r.captured for r in got.values()}) == 1
    timed = rows("page_id long, url string, html string, seen timestamp", (1, None, "x", datetime(2026, 3, 1, 9, 5, tzinfo=timezone.utc)))
    written = web_archive.write_archives(timed, folder, captured="seen")
    assert web_archive.read_records(written, folder).first().captured == "2026-03-01T09:05:00Z"


def page(i, article, ad="Buy"):
    return (f"<html><head><title>T{i}</title><script>'</p>'</script></head><body><nav><ul><li>Home<li>{i}</ul></nav>"
            f"<div>Welcome to the site</div><div class='ad'>{ad} {i}</div>{article}"
            f"<section id=comments><p>Nice {i}</p></section><footer>&copy; {i}</footer></body></html>")


def test_main_text_of_pages(rows):
    pages = [(i, f"http://a.org/{i}", page(i, f"<h1>Title &amp; {i}</h1><p>One <b>bold{i}</b>\n text<br>more<p>Two {i}")) for i in range(40)]
    pages += [(50, "http://b.org/", page(1, "<article><p>Only this</p></article><p>not this</p>")), (51, None, None),
              (52, "http://a.org/x", ""), (53, "odd", "<p>un<i>closed <!-- c --> &lt;tag"), (54, "http://c.org", "1 < 2 & 3")]
    table = rows("page_id long, url string, html string, text string, host string", *[(*p, "", "") for p in pages])
    result = wrapper_extract.extract_text(table)
    got = {r.page_id: r.text for r in result.collect()}
    assert sorted(result.columns) == sorted(table.columns)
    for i in range(40):  # the welcome line is the same on all pages of the host
        assert got[i] == f"Title & {i}\n\nOne bold{i} text more\n\nTwo {i}"
    assert [got[i] for i in range(50, 55)] == ["Only this", "", "", "unclosed <tag", "1 < 2 & 3"]
    assert wrapper_extract.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<html><body class='has-sidebar'>{}</body></html>", "<main id='no-sidebar'>{}</main>",
    "<body><div class='has-sidebar'>{}</div></body>", "<div class='no-comments'><article>{}</article></div>",
    "<article class='social-post'>{}</article>", "<form id='page'><div>{}</div></form>",
    "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>", "<title>T</title><svg width='1'/>{}"])
def test_articles_in_odd_wrappers_are_kept(page):
    article = "<h1>Title</h1><p>A text of some length</p><div class='comments'><article class='comment'>Nice</article></div>"
    assert wrapper_extract.main_text(page.format(article), None) == "Title\n\nA text of some length"


def test_long_comments_stay_out():
    comments = "<div class='comments'>" + "<article class='comment'><p>I think so too</p></article>" * 9 + "</div>"
    assert wrapper_extract.main_text(f"<h1>Title</h1><p>Text</p>{comments}", None) == "Title\n\nText"


def test_alignment_matches_the_most_nodes():
    def node(label, *children):
        return [label, 1, "", list(children)]

    a = [node("p"), node("div", node("x"), node("y")), node("ul")]
    b = [node("div"), node("p"), node("div", node("x"), node("y")), node("p"), node("ul")]
    assert wrapper_extract.align(a, b) == [(0, 1), (1, 2), (2, 4)]


RECIPE = ("<body><div class='top'>The Kitchen Site</div><h1>{0}</h1><h2>Ingredients</h2><p>{0} flour</p><h2>Method</h2>"
          "<p>Mix {0}</p><div>All rights reserved</div></body>")


@pytest.mark.parametrize("pages", [3, 25])
def test_constant_subheadings_stay_on_small_and_large_hosts(rows, pages):
    table = rows("url string, html string, _host string", *[(f"http://a.b/{i}", RECIPE.format(f"dish {i}"), "kept") for i in range(pages)])
    for r in wrapper_extract.extract_text(table).collect():
        dish = f"dish {r.url[11:]}"
        assert r.text.split("\n\n") == [dish, "Ingredients", f"{dish} flour", "Method", f"Mix {dish}"] and r._host == "kept"


def test_deep_pages_lose_nothing_and_end():
    page = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after</p>"
    assert wrapper_extract.main_text(page, wrapper_extract._as_template(wrapper_extract.parse(page))) == "deep\n\nafter"
    a, b = ("".join(f"<div><{x}>{i}</{x}><div>" for i in range(40)) for x in ("p", "h2"))  # siblings differ at 40 levels
    merged = wrapper_extract.merge(*[wrapper_extract._as_template(wrapper_extract.parse(x)) for x in (a, b)])
    assert merged[1] == 2
