"""Main text of web pages by wrapper induction.

Pages of one host are made by one template. Their block trees are aligned by
simple tree matching, the pairing of ordered children that matches the most
nodes, and folded into one tree per host; repeated siblings share a slot. A
slot whose text is the same on all pages belongs to the template, one whose
text varies holds content. A page is aligned with its host's tree and keeps the
varying slots and the constant lines among them, such as subheadings, less the
regions whose role is plain (menus, footers, adverts, forms, comments). Where a
page marks its article, it keeps the whole of it and nothing else.

Every page takes part in its host's tree. Trees are folded within each task
first and have the size of a template, not of the pages, so a host with a huge
number of pages needs no more room than others.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, small_side, stored

# Tags that separate blocks of text; all others are part of the text around them.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select
summary table tbody td tfoot th thead tr ul
""".split())
# Tags whose contents are no text of the page, and tags that end by themselves.
HIDDEN = "script style template noscript iframe object svg math textarea title"
# A new block of these kinds ends an open one of the kinds it can't be inside of.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table menu dir select".split())
ASIDE = frozenset("nav header footer aside form menu dialog search select fieldset".split())
# Blocks that hold the page or its article, whatever their class says.
WHOLE = frozenset("html body main".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
# Words in class and id attributes that tell a region's role.
MARKS = frozenset("""
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
disclaimer footer header masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo
promoted recommended related reply replies respond share sharing sidebar signup skip social sponsor sponsored
subscribe toolbar widget
""".split())
# Fewer pages than this can't show that a text belongs to the template.
TEMPLATE_PAGES = 3
# Blocks nested deeper than this count as neighbours, much as browsers treat them.
DEEPEST = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b[^>]*/>|<(" + HIDDEN.replace(" ", "|") + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
_ROLE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block:
    """A block element: its label, whether its role sets it aside, its texts and its child blocks in order.

    ``unsure`` marks a role that wrappers of a whole page can seem to have: forms and class words.
    """

    __slots__ = ("aside", "label", "parts", "tag", "unsure")

    def __init__(self, tag: str, attributes: str = ""):
        words: list[str] = []
        self.tag, self.aside, self.unsure = tag, tag in ASIDE, tag == "form"
        if attributes:
            for kind, *values in _ROLE.findall(attributes):
                found = re.split(r"[^a-z]+", "".join(values).lower())
                words += found
                if kind.lower() == "role":
                    if ROLES.intersection(found):
                        self.aside, self.unsure = True, False
                elif not self.aside and tag not in WHOLE and MARKS.intersection(found):
                    self.aside = self.unsure = True
        self.label = " ".join([tag, *sorted(set(filter(None, words)))])
        self.parts: list[str | Block] = []


def parse(page: str) -> Block:
    """The tree of blocks of a page. Unclosed and misnested tags are repaired as browsers do."""
    root = Block("root")
    stack, at, text = [root], 0, []

    def close_text() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                stack[-1].parts.append(joined)
            text.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        close_text()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":  # a paragraph holds no blocks
            stack.pop()
        if tag in ENDS:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ENDS[tag]:
                    del stack[depth:]
                elif stack[depth].tag in SCOPES:
                    break
        if len(stack) > DEEPEST:
            stack.pop()
        block = Block(tag, m[4])
        stack[-1].parts.append(block)
        if tag != "hr":
            stack.append(block)
    text.append(page[at:])
    close_text()
    return root


# A template node is [label, pages, text or None if it varies, children].
def _as_template(block: Block) -> list:
    own = "\n".join(x for x in block.parts if isinstance(x, str))
    return [block.label, 1, own, _folded([_as_template(x) for x in block.parts if isinstance(x, Block)])]


def _folded(children: list[list]) -> list[list]:
    """Children with runs of one label as one slot."""
    out: list[list] = []
    for child in children:
        if out and out[-1][0] == child[0]:
            out[-1] = merge(out[-1], child)
            out[-1][1] = 1
        else:
            out.append(child)
    return out


def align(a: list[list], b: list[list], scores: dict[tuple[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Simple tree matching: the pairs of ordered children under which the most nodes match.

    ``scores`` keeps the number of matches below each pair of nodes, so that none is worked out twice.
    """
    scores = {} if scores is None else scores
    if [x[0] for x in a] == [x[0] for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _matched(x, y, scores))
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def _matched(a: list, b: list, scores: dict[tuple[int, int], int]) -> int:
    if a[0] != b[0]:
        return 0
    pair = id(a), id(b)
    if pair not in scores:
        scores[pair] = 1 + sum(_matched(a[3][i], b[3][j], scores) for i, j in align(a[3], b[3], scores))
    return scores[pair]


def merge(a: list, b: list, scores: dict[tuple[int, int], int] | None = None) -> list:
    """One template of two: aligned nodes become one, the others stay in their places. Equal ones count once."""
    if scores is None:
        if a[2:] == b[2:]:
            return a if a[1] > b[1] else b
        scores = {}
    children, i, j = [], 0, 0
    for x, y in [*align(a[3], b[3], scores), (len(a[3]), len(b[3]))]:
        children += a[3][i:x] + b[3][j:y]
        if x < len(a[3]):
            children.append(merge(a[3][x], b[3][y], scores))
        i, j = x + 1, y + 1
    return [a[0], a[1] + b[1], a[2] if a[2] == b[2] else None, children]


def _constant(node: list) -> bool:
    """Whether a slot and all in it read the same on every page."""
    return node[2] is not None and all(map(_constant, node[3]))


def main_text(page: str, template: list | None) -> str:
    """The article of a page: its varying blocks outside set-aside regions, two line breaks between them."""
    root = parse(page)
    _free_article(root)
    marked = _marked(root)
    # where whole articles repeat, as on mirrors, sameness tells nothing
    use = template is not None and template[1] >= TEMPLATE_PAGES and not _constant(template)
    out: list[str] = []

    def walk(block: Block, slots: list | None, inside: bool) -> None:
        if block.aside:
            return
        inside = inside or block.tag in ("article", "main")
        children = {}
        blocks = [x for x in block.parts if isinstance(x, Block)]
        if slots is not None and blocks:
            runs, labels = [], []
            for x in blocks:
                if not labels or labels[-1] != x.label:
                    labels.append(x.label)
                runs.append(len(labels) - 1)
            found = dict((j, slots[3][i]) for i, j in align(slots[3], [[x, 1, None, []] for x in labels]))
            children = {id(x): found.get(r) for x, r in zip(blocks, runs)}
        same = [isinstance(x, Block) and (x.aside or not inside and fixed(x, children.get(id(x)))) for x in block.parts]
        content = [i for i, fix in enumerate(same) if not fix]
        for i, x in enumerate(block.parts):
            if isinstance(x, Block):
                # a constant line between content, such as a subheading, belongs to it
                line = not any(isinstance(y, Block) for y in x.parts)
                if not same[i] or line and content and content[0] < i < content[-1]:
                    walk(x, children.get(id(x)), inside)
            elif inside or not marked:
                out.append(x)

    def fixed(block: Block, slots: list | None) -> bool:
        return slots is not None and slots[1] >= TEMPLATE_PAGES and _constant(slots) and block.tag != "h1"

    walk(root, template if use else None, False)
    return "\n\n".join(out)


def _marked(block: Block) -> bool:
    return any(isinstance(x, Block) and not x.aside and (x.tag in ("article", "main") or _marked(x))
               for x in block.parts)


def _free_article(root: Block) -> None:
    """Keep blocks that only seem to be set aside, such as ``<div class="has-sidebar">`` around a whole article.

    They hold most of the page's text and its heading or article, and no article lies outside of them.
    """
    if _marked(root):
        return
    sizes: dict[int, tuple[int, bool]] = {}

    def measure(block: Block) -> tuple[int, bool]:
        size, article = 0, block.tag in ("h1", "main", "article")
        for x in block.parts:
            if isinstance(x, str):
                size += len(x)
            elif not x.aside or x.unsure:
                n, holds = measure(x)
                size += n
                # articles with a class word of their own can be comments or teasers
                article |= holds and not (x.tag == "article" and x.aside and not _has_heading(x))
        sizes[id(block)] = size, article
        return size, article

    def free(block: Block) -> None:
        for x in block.parts:
            if isinstance(x, Block) and (not x.aside or x.unsure):
                size, article = sizes[id(x)]
                if x.aside and article and 2 * size > total:
                    x.aside = False
                if not x.aside:
                    free(x)

    total = measure(root)[0]
    free(root)


def _has_heading(block: Block) -> bool:
    return any(isinstance(x, Block) and (x.tag == "h1" or _has_heading(x)) for x in block.parts)


def host_of(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))


def induce_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``(host, template)`` of every host, folded from all of its pages."""
    bounded_batches(pages.sparkSession)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(known), pa.string()), pa.array(map(json.dumps, known.values()),
                                                                                 pa.string())], ["host", "template"])
        for batch in batches:
            for host, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                tree = _as_template(parse(text)) if batch.schema.names[1] == "page" else json.loads(text)
                known[host] = merge(known[host], tree) if host in known else tree
            if len(known) > 2000:
                yield result()
                known.clear()
        yield result()

    schema = "host string, template string"
    parts = pages.select(host_of(url).alias("host"), F.coalesce(page, F.lit("")).alias("page")).mapInArrow(fold, schema)
    # a host's partial trees meet in two steps, so that one with pages in every task isn't left to a single one
    spread = parts.repartition("host", F.pmod(F.xxhash64("template"), F.lit(32))).mapInArrow(fold, schema)
    return stored(spread.repartition("host").sortWithinPartitions("host").mapInArrow(fold, schema), "templates")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``into`` (empty if it has none).

    Null pages are empty; pages without a URL share a template of their own. A
    column named ``into`` is replaced; an empty table stays empty.
    """
    host, template = "_host", "_template"
    while {host, template} & set(pages.columns):
        host, template = f"_{host}", f"_{template}"
    templates = induce_templates(pages, url, page).select(F.col("host").alias(host), F.col("template").alias(template))
    known: dict[str, list] = {}

    def run(texts: pa.Array, trees: pa.Array) -> pa.Array:
        out = []
        for text, tree in zip(texts.to_pylist(), trees.to_pylist()):
            if tree is not None and tree not in known:
                if len(known) > 2000:
                    known.clear()
                known[tree] = json.loads(tree)
            out.append(main_text(text or "", known.get(tree)))
        return pa.array(out, pa.string())

    joined = pages.join(small_side(templates, 20_000), host_of(url) == F.col(host), "left")
    return (joined.withColumn(into, F.arrow_udf(run, "string").asNondeterministic()(page, template))
            .drop(host, template))
