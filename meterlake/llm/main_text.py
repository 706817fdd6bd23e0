"""Main text of web pages, by comparing pages of the same host."""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from collections import Counter
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.url_rules import LOWER, UPPER, url_part
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

#: Elements that hold no text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "select", "title")
#: Elements without content and end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that only mark up words inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements around the main text.
BOILERPLATE = frozenset("nav header footer aside form button dialog menu head".split())
#: Words in a class or id that name something around the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
#: Names of what readers wrote, often longer than the main text.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Words in a name that tells what an element has, not what it is, as in "has-sidebar".
JOINING = frozenset("has have with without no and".split())
#: Roles of elements around the main text.
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: What these elements open when an earlier one is still open ends that one.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot tr body html article section main div".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>" + "|".join(SILENT) + r")(?=[\s/>])[^>]*+>.*?(?:</(?P=silent)\s*>|\Z)"
    # A tag ends at the first > outside quotes (after a quote that nothing closes, at the next one) or with the page.
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: At least so many other pages must show a node before it can be part of the template.
MIN_PAGES = 3
#: What a headline and an article leave as marks on all elements around them.
HEADLINE, ARTICLE = 1, 2
MARKS = {"h1": HEADLINE, "article": ARTICLE, "main": ARTICLE}


class Node:
    """A block element: its label, blocks of own text in page order, and inner elements.

    Pages can nest elements thousands deep, so nothing here calls itself.
    """

    __slots__ = ("tag", "label", "skip", "sure", "marks", "parts")

    def __init__(self, tag: str, attributes: str = "") -> None:
        names = {k.lower(): (a or b or c).lower() for k, a, b, c in NAMED.findall(attributes)} if "=" in attributes else {}
        self.tag = tag
        self.label = f"{tag}.{names['class']}" if "class" in names else tag
        given = [re.findall("[a-z]+", n) for n in f"{names.get('class', '')} {names.get('id', '')}".split()] if names else []
        listed = [ws for ws in given if not BOILERPLATE_NAMES.isdisjoint(ws)]
        other = tag in BOILERPLATE or names.get("role") in BOILERPLATE_ROLES
        self.skip = (other or bool(listed)) and tag not in ("html", "body")
        # A form or a name such as "has-sidebar" may as well enclose the main text.
        self.sure = (other and tag != "form") or any(
            JOINING.isdisjoint(ws) and (ws[-1] in BOILERPLATE_NAMES or not COMMENT_NAMES.isdisjoint(ws)) for ws in listed
        )
        self.marks = MARKS.get(tag, 0)
        self.parts: list[str | Node] = []

    def inner(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def walk(self, enter: Callable[[Node], bool]) -> Iterator[str | Node]:
        """All parts below this element in page order, without those inside elements not to ``enter``."""
        entered = [iter(self.parts)]
        while entered:
            for p in entered[-1]:
                yield p
                if isinstance(p, Node) and enter(p):
                    entered.append(iter(p.parts))
                    break
            else:
                entered.pop()

    def blocks(self) -> Iterator[str]:
        """The texts in this element and below, without skipped ones."""
        return (p for p in self.walk(lambda n: not n.skip) if isinstance(p, str))

    def may_open(self) -> bool:
        """Whether this skipped element can enclose the main text."""
        return not self.sure or self.marks > 0

    def size(self) -> int:
        """Characters in this element and below, without what can only be skipped."""
        return sum(len(p) for p in self.walk(lambda n: not n.skip or n.may_open()) if isinstance(p, str))

    def skipped(self) -> Iterator[Node]:
        """The outermost skipped elements."""
        return (p for p in self.walk(lambda n: not n.skip) if isinstance(p, Node) and p.skip)


def parse(page: str | None) -> Node:
    """The block elements of a page.  Tags may be missing or left open."""
    root = Node("root")
    path, text, hidden, at = [root], [], [], 0
    opened: Counter[str] = Counter()

    def close(first: int) -> None:
        opened.subtract(n.tag for n in path[first:])
        del path[first:]

    def flush() -> None:
        if words := " ".join(html.unescape("".join(text)).split()):
            path[-1].parts.append(words)
        text.clear()

    page = page or ""
    for m in TOKEN.finditer(page):
        if not hidden:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            # A marked phrase of another kind inside a block, such as an advert in a span.
            if m["end"]:
                if hidden and hidden[-1] == tag:
                    hidden.pop()
            elif hidden or (tag not in VOID and "=" in m["attributes"] and Node(tag, m["attributes"]).skip):
                if tag not in VOID:
                    hidden.append(tag)
            elif tag in ("br", "img"):
                text.append(" ")
            continue
        hidden.clear()
        flush()
        if m["end"]:
            if opened[tag] > 0:
                close(next(k for k in range(len(path) - 1, 0, -1) if path[k].tag == tag))
            continue
        if path[-1].tag == "p":
            close(len(path) - 1)
        ends = CLOSES.get(tag, ())
        for k in range(len(path) - 1, 0, -1):
            if path[k].tag in ends:
                close(k)
                break
            if path[k].tag in HOLDERS:
                break
        node = Node(tag, m["attributes"])
        path[-1].parts.append(node)
        for around in reversed(path):
            if around.marks | node.marks == around.marks:
                break
            around.marks |= node.marks
        if tag not in VOID:
            path.append(node)
            opened[tag] += 1
    if not hidden:
        text.append(page[at:])
    flush()
    return root


class Outline:
    """An element to compare: label, text hash, inner outlines, and what it stands for.

    That is the page's elements (``nodes``) or, in the model of a host, its number from
    the top.  Outlines with the same labels in the same order and depth have one ``shape``.
    """

    __slots__ = ("label", "text", "inner", "shape", "nodes", "number")

    def __init__(self, label: str, text: int, nodes: list[Node] | None = None, number: int = 0) -> None:
        self.label, self.text, self.nodes, self.number = label, text, nodes, number
        self.inner: list[Outline] = []
        self.shape = hash((label,))

    def close(self) -> None:
        """Take the shape from the inner outlines, which are complete."""
        self.shape = hash((self.label, *(x.shape for x in self.inner)))

    def walk(self) -> Iterator[tuple[int, Outline]]:
        """This outline and all below with their depth, from the top."""
        ahead = [(0, self)]
        while ahead:
            depth, s = ahead.pop()
            yield depth, s
            ahead += [(depth + 1, x) for x in reversed(s.inner)]


def outline_of(top: Node) -> Outline:
    """The outline of a page; like neighbours without inner elements are one."""
    made: dict[Node, Outline] = {}
    for node in reversed([top, *(p for p in top.walk(lambda n: True) if isinstance(p, Node))]):
        inner: list[Outline] = []
        for child in node.inner():
            s = made.pop(child)
            if inner and not s.inner and not inner[-1].inner and inner[-1].label == s.label:
                inner[-1].text = hash_text(f"{inner[-1].text} {s.text}")
                inner[-1].nodes.append(child)
            else:
                inner.append(s)
        own = " ".join(p for p in node.parts if isinstance(p, str))
        made[node] = Outline(node.label, hash_text(own + "".join(f" {s.text}" for s in inner)), [node])
        made[node].inner = inner
        made[node].close()
    return made[top]


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def dump(top: Outline) -> str:
    """An outline as text, to send it to other tasks."""
    return json.dumps([(depth, s.label, s.text) for depth, s in top.walk()])


def load(model: str) -> Outline:
    """The outline that :func:`dump` wrote, numbered from the top."""
    path: list[Outline] = []
    made = []
    for number, (depth, label, text) in enumerate(json.loads(model)):
        made.append(Outline(label, text, number=number))
        del path[depth:]
        if path:
            path[-1].inner.append(made[-1])
        path.append(made[-1])
    for s in reversed(made):
        s.close()
    return made[0]


Pairs = list[tuple[Outline, Outline]]


def align(a: Outline, b: Outline) -> Pairs:
    """Simple tree matching: pairs of nodes of two trees, as many as match in order and depth."""
    steps, pairs = [matching(a, b)], None
    while steps:
        try:
            steps.append(matching(*steps[-1].send(pairs)))
            pairs = None
        except StopIteration as done:
            steps.pop()
            pairs = done.value
    return pairs


def matching(a: Outline, b: Outline) -> Generator[tuple[Outline, Outline], Pairs, Pairs]:
    """One level of :func:`align`: asks for the pairs of inner trees and returns its own."""
    if a.label != b.label:
        return []
    if a.shape == b.shape:
        return [(x, y) for (_, x), (_, y) in zip(a.walk(), b.walk())]
    xs, ys, pairs = a.inner, b.inner, [(a, b)]
    # Trees of one shape at either end match each other in some best solution.
    first = alike(xs, ys)
    last = alike(xs[first:][::-1], ys[first:][::-1])
    middle = slice(first, len(xs) - last), slice(first, len(ys) - last)
    for x, y in [*zip(xs[:first], ys), *zip(xs[middle[0].stop :], ys[middle[1].stop :])]:
        pairs += yield x, y
    xs, ys = xs[middle[0]], ys[middle[1]]
    # How many pairs two trees have depends on their shapes alone, so each two shapes are matched once.
    found: dict[tuple[int, int], tuple[Outline, Outline, Pairs]] = {}
    mine, theirs = ({s.shape: s for s in side} for side in (xs, ys))
    for x in mine.values():
        for y in theirs.values():
            if x.label == y.label:
                found[x.shape, y.shape] = x, y, (yield x, y)
    gains = {shapes: len(known) for shapes, (_, _, known) in found.items()}
    for i, j in in_order([x.shape for x in xs], [y.shape for y in ys], gains):
        x, y, known = found[xs[i].shape, ys[j].shape]
        pairs += known if x is xs[i] and y is ys[j] else (yield xs[i], ys[j])
    return pairs


def in_order(xs: list[int], ys: list[int], gains: dict[tuple[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Places of items of both lists that go together, in order in both, with the largest sum of ``gains``.

    By default equal items go together and gain one.  Only every so many rows of the
    table of best sums are kept and those between are made again on the way back, so
    that long lists fit in memory.
    """
    if gains is None:
        gains = {(x, x): 1 for x in xs}
    if len(xs) == len(ys) == 1:
        return [(0, 0)] if (xs[0], ys[0]) in gains else []
    kinds = {y: k for k, y in enumerate(dict.fromkeys(ys))}
    table = {x: np.array([gains.get((x, y), 0) for y in kinds], np.int64) for x in set(xs)}
    at = np.array([kinds[y] for y in ys], int)

    def following(row: np.ndarray, x: int) -> np.ndarray:
        after = row.copy()
        np.maximum(row[1:], row[:-1] + table[x][at], out=after[1:])
        return np.maximum.accumulate(after)

    step = math.isqrt(len(xs)) + 1
    row, kept = np.zeros(len(ys) + 1, np.int64), []
    for i, x in enumerate(xs):
        if i % step == 0:
            kept.append(row)
        row = following(row, x)
    chosen, j = [], len(ys)
    for first in range(len(kept) - 1, -1, -1):
        rows = [kept[first]]
        part = xs[first * step : (first + 1) * step]
        for x in part:
            rows.append(following(rows[-1], x))
        for k in range(len(part), 0, -1):
            if rows[k][j] > rows[k - 1][j]:
                j = int(np.searchsorted(rows[k], rows[k][j])) - 1
                chosen.append((first * step + k - 1, j))
    return chosen[::-1]


def alike(xs: list[Outline], ys: list[Outline]) -> int:
    """How many outlines at the start of both lists have the same shapes."""
    return next((n for n, (x, y) in enumerate(zip(xs, ys)) if x.shape != y.shape), min(len(xs), len(ys)))


def open_wrappers(top: Node) -> None:
    """Open skipped elements as long as one holds more text than all that is shown."""
    while True:
        found = [n for n in top.skipped() if n.may_open()]
        widest = max(found, key=Node.size, default=None)
        if widest is None or widest.size() <= sum(map(len, top.blocks())):
            return
        widest.skip = False


def marked(node: Node) -> list[Node]:
    """The outermost articles that are not skipped."""
    is_article = lambda n: n.tag in ("article", "main")
    return [p for p in node.walk(lambda n: not n.skip and not is_article(n)) if isinstance(p, Node) and not p.skip and is_article(p)]


def remove_template(pairs: Pairs, template: set[int]) -> None:
    """Empty the elements that say on this page what the template says; never the page itself or a whole article."""
    for theirs, mine in pairs[1:]:
        if theirs.text == mine.text and theirs.number in template:
            for n in mine.nodes:
                if not n.marks & ARTICLE:
                    n.parts.clear()


def main_text(root: Node) -> str:
    """The blocks of the page's article, or of the whole page where none is marked."""
    if not marked(root):
        open_wrappers(root)
    top = marked(root) or [root]
    for n in top:
        open_wrappers(n)
    return "\n".join(b for n in top for b in n.blocks())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its characters).

    Pages of a host are aligned with one of them by simple tree matching.  Nodes
    with the same text on most pages are the host's template; pages with equal
    main texts count once.  A template node is left out of the pages where it
    says the same, inside articles too.  The text is what remains of the page's
    marked article, or of the whole page where none is marked.  Elements named as
    menus, headers, footers, sidebars, notices, adverts, forms or comments are
    left out in both cases, unless one encloses the main text: it holds more text
    than all that is shown, and its name or content allows it.
    Character references are decoded, white space inside a block is one space,
    and blocks are joined by line breaks in page order.

    A null or empty page has an empty text.  Elements may be nested or left open
    thousands deep.  Pages without address belong to one
    host; hosts of fewer than four different pages have no template.  Each
    repeated page has its row.  Other columns are ignored.
    """
    host = F.translate(url_part(F.col("url"), 1), UPPER, LOWER)
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    blank = F.trim(F.coalesce("html", F.lit(""))) == ""
    first = rows.groupBy("host").agg(F.min_by("html", F.struct(blank, F.xxhash64("page_id", "html"))).alias("html"))

    def outline(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"host": f["host"], "model": [dump(outline_of(parse(p))) for p in f["html"]]})

    models = reliable_checkpoint(first.mapInPandas(outline, "host string, model string"))
    joined = rows.join(broadcast_if_small(models), "host")

    def loaded(known: dict[str, Outline], model: str) -> Outline:
        if model not in known:
            if len(known) > 1000:
                known.clear()
            known[model] = load(model)
        return known[model]

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for f in frames:
            texts, votes = [], []
            for page, model in zip(f["html"], f["model"]):
                root = parse(page)
                pairs = align(loaded(known, model), outline_of(root))
                votes.append([2 * theirs.number + (theirs.text == mine.text) for theirs, mine in pairs])
                texts.append(hash_text(main_text(root)))
            yield pd.DataFrame({"host": f["host"], "text": texts, "votes": votes})

    votes = joined.select("host", "html", "model").mapInPandas(vote, "host string, text long, votes array<int>")
    voted = votes.groupBy("host", "text").agg(F.min("votes").alias("votes")).select("host", F.explode("votes").alias("vote"))
    counts = voted.groupBy("host", F.shiftright("vote", 1).alias("node")).agg(
        F.count("*").alias("pages"), F.sum(F.col("vote").bitwiseAND(F.lit(1))).alias("same")
    )
    # The model page itself always agrees.
    constant = counts.where((F.col("pages") > MIN_PAGES) & (2 * (F.col("same") - 1) > F.col("pages") - 1))
    templates = constant.groupBy("host").agg(F.collect_list("node").alias("template"))
    wrappers = reliable_checkpoint(models.join(templates, "host", "left"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for f in frames:
            texts = []
            for page, model, template in zip(f["html"], f["model"], f["template"]):
                root = parse(page)
                if template is not None:
                    remove_template(align(loaded(known, model), outline_of(root)), set(template))
                texts.append(main_text(root))
            yield pd.DataFrame({"page_id": f["page_id"], "url": f["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    ids = pages.schema["page_id"].dataType.simpleString()
    return rows.join(broadcast_if_small(wrappers), "host").mapInPandas(extract, f"page_id {ids}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
