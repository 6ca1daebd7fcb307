"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  A few of them serve as its wrappers: the
element tree of every page, with all of its text, is aligned with each by simple tree
matching, so that blocks of text get the places of their counterparts.  A place whose texts
mostly stand on other pages too belongs to the template, even where menus or notices come in
several versions; a place whose texts vary is content.  With several wrappers one odd page
does no harm.

What elements declare completes this.  An article with a text that varies is content as a
whole, with headings that every page has; one that is the same on other pages is part of the
template, unless the page has no other.  Adverts, menus, notices, forms or reader comments
that vary from page to page are set aside by their names.  A host of too few pages to compare
has only its declared articles to go by, where they hold most of a page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcat.llm.texts import map_slices, write_step
from reelcat.llm.url_filter import url_host
from reelcat.sources.pages import Node, parse_html

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "canvas"}
BESIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
# Words in class, id or role that mark an element as no part of the article ...
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "nav", "navigation", "navbar", "menu",
         "breadcrumb", "breadcrumbs", "sidebar", "complementary", "footer", "contentinfo", "comment", "comments", "respond", "replies", "cookie", "cookies",
         "consent", "notice", "newsletter", "subscribe", "popup", "modal", "share", "sharing", "social", "related", "login"}
# ... if the rest of the name is only about layout: "ad-box" is one, "social-policy" is not.
LAYOUT = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "group", "header", "item", "left", "links", "list", "main", "page",
          "panel", "reader", "right", "row", "section", "site", "slot", "top", "unit", "user", "widget", "wrap", "wrapper"}
SPACE = re.compile(r"\s+")
# Rows of a matching table that are held at once, at least.
HELD_ROWS = 64


# Where a block stands: in an element set aside, in no article, or else the number of its article on the page.
ASIDE, OPEN = -1, 0


class Leaf:
    """One block of text."""

    __slots__ = ("text", "zone")
    shape, size, blocks = "#", 1, 1

    def __init__(self, text: str, zone: int) -> None:
        self.text, self.zone = text, zone


class Branch:
    """An element with text below it; ``shape`` spells its tags, ``size`` counts its nodes and ``blocks`` those of text."""

    __slots__ = ("blocks", "children", "shape", "size", "tag")

    def __init__(self, tag: str, children: list) -> None:
        self.tag, self.children = tag, children
        self.shape = hash((tag, *[c.shape for c in children]))
        self.size = 1 + sum([c.size for c in children])
        self.blocks = sum([c.blocks for c in children])


def set_aside(node: Node, article: bool) -> bool:
    """Whether an element declares itself no part of the article."""
    if node.tag in BESIDE or (node.tag == "header" and not article) or "hidden" in node.attrs:
        return True
    if node.tag in ("html", "body", "article", "main"):
        return False
    names = " ".join(node.attrs.get(k) or "" for k in ("class", "id", "role")).lower().split()
    words = [set(re.split("[-_]+", name)) for name in names]
    return any(name & MARKS and name <= MARKS | LAYOUT for name in words)


def blocks(html: str) -> Branch:
    """The tree of all text blocks of a page; only what is hidden, as scripts and styles are, has none.

    White space in a block is one space.  An article within a main element counts by
    itself.  Elements are walked with a stack, so the depth of a page has no limit.
    """
    root, articles, mains = Branch("html", []), 0, {OPEN}
    # Of each open block element: the node, its children still to come, blocks so far, text pieces so far, where it stands.
    top = parse_html(html)
    stack: list[tuple] = [(top, iter(top.children), [], [], OPEN)]

    def flush(found: list, pieces: list[str], zone: int) -> None:
        if text := SPACE.sub(" ", "".join(pieces)).strip():
            found.append(Leaf(text, zone))
        pieces.clear()

    while stack:
        node, children, found, pieces, zone = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if node.tag in INLINE and stack and stack[-1][3] is pieces:
                continue
            flush(found, pieces, zone)
            if not stack:
                root = Branch("html", found)
            elif found:
                stack[-1][2].append(Branch(node.tag, found))
        elif not isinstance(child, Node):
            pieces.append(child)
        elif child.tag == "br":
            pieces.append(" ")
        elif child.tag in HIDDEN:
            if child.tag not in INLINE:
                flush(found, pieces, zone)
        elif zone != ASIDE and set_aside(child, zone != OPEN):
            if child.tag not in INLINE:
                flush(found, pieces, zone)
            stack.append((child, iter(child.children), [], [], ASIDE))
        elif child.tag in INLINE:
            stack.append((child, iter(child.children), found, pieces, zone))
        else:
            flush(found, pieces, zone)
            if (child.tag == "article" and zone in mains) or (child.tag == "main" and zone == OPEN):
                zone = articles = articles + 1
                if child.tag == "main":
                    mains.add(zone)
            stack.append((child, iter(child.children), [], [], zone))
    return root


def leaves(tree: Branch | Leaf) -> list[Leaf]:
    """The blocks of a tree in page order."""
    found, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, Leaf):
            found.append(node)
        else:
            stack.extend(reversed(node.children))
    return found


def align(page: Branch, wrapper: Branch) -> dict[int, int]:
    """Simple tree matching: for blocks of ``page`` (by id) the number of the wrapper's block in the same place.

    Only nodes of equal tags are matched, in order, parents before children.  Runs
    of equal shape at either end of two child lists match as they stand; a table
    over the rest finds the pairing with most nodes.
    """
    found: list[int | None] = [None] * page.blocks
    # Pairs of nodes, each with the number of its first block.
    stack = [(page, 0, wrapper, 0)]
    while stack:
        a, at, b, place = stack.pop()
        if a.shape == b.shape:
            found[at : at + a.blocks] = range(place, place + a.blocks)
            continue
        x, y = a.children, b.children
        start = 0
        while start < min(len(x), len(y)) and x[start].shape == y[start].shape:
            start += 1
        end = 0
        while end < min(len(x), len(y)) - start and x[-1 - end].shape == y[-1 - end].shape:
            end += 1
        equal = sum([c.blocks for c in x[:start]])
        found[at : at + equal] = range(place, place + equal)
        after, last = at + a.blocks, place + b.blocks
        tail = sum([c.blocks for c in x[len(x) - end :]])
        found[after - tail : after] = range(last - tail, last)
        x, y = x[start : len(x) - end], y[start : len(y) - end]
        if x and y:
            firsts, others = (list(accumulate([c.blocks for c in side], initial=n + equal)) for side, n in ((x, at), (y, place)))
            stack += [(x[i], firsts[i], y[j], others[j]) for i, j in pair(x, y)]
    return {id(leaf): place for leaf, place in zip(leaves(page), found, strict=True) if place is not None}


def pair(x: list, y: list) -> list[tuple[int, int]]:
    """The pairing in order of two child lists, by position, that matches most nodes, counting for two children the smaller size.

    Of the table over both lists only some rows are kept; those between are computed
    again on the way back, so long lists need little memory.
    """
    if len(x) == len(y) == 1:
        return [(0, 0)] if kind(x[0]) == kind(y[0]) else []
    numbers: dict[str, int] = {}
    kinds, others = (np.array([numbers.setdefault(kind(c), len(numbers)) for c in side]) for side in (x, y))
    sizes, widths = (np.array([c.size for c in side]) for side in (x, y))

    def rows(first: np.ndarray, begin: int) -> list[np.ndarray]:
        found = [first]
        for i in range(begin, min(begin + step, len(x))):
            both = found[-1][:-1] + np.where(others == kinds[i], np.minimum(widths, sizes[i]), 0)
            found.append(np.concatenate(([0], np.maximum.accumulate(np.maximum(both, found[-1][1:])))))
        return found

    step = max(HELD_ROWS, isqrt(len(x)))
    begins = range(0, len(x), step)
    kept = [np.zeros(len(y) + 1, np.int64)]
    for begin in begins[:-1]:
        kept.append(rows(kept[-1], begin)[-1])
    pairs, i, j = [], len(x), len(y)
    for begin in reversed(begins):
        best = rows(kept.pop(), begin)
        while i > begin and j:
            if best[i - begin][j] == best[i - begin - 1][j]:
                i -= 1
            elif best[i - begin][j] == best[i - begin][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
    return pairs


def kind(node: Branch | Leaf) -> str:
    return "#" if isinstance(node, Leaf) else node.tag


def outline(tree: Branch) -> str:
    """A tree without its texts: tags in brackets, and a digest for each block."""
    words, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            words.append(node)
        elif isinstance(node, Leaf):
            words.append("#" + xxhash.xxh32_hexdigest(node.text))
        else:
            words.append("(" + node.tag)
            stack += [")", *reversed(node.children)]
    return " ".join(words)


@lru_cache(maxsize=256)
def outlined(text: str) -> Branch:
    """The tree that ``outline`` wrote, each block with its digest as text."""
    stack: list[tuple[str, list]] = [("", [])]
    for word in text.split(" "):
        if word == ")":
            tag, children = stack.pop()
            stack[-1][1].append(Branch(tag, children))
        elif word[0] == "(":
            stack.append((word[1:], []))
        else:
            stack[-1][1].append(Leaf(word[1:], OPEN))
    return stack[0][1][0]


def places(page: str, wrapper: str) -> list[int | None]:
    """For each block of an outlined page the number of the wrapper's block in the same place."""
    tree = outlined(page)
    found = align(tree, outlined(wrapper))
    return [found.get(id(leaf)) for leaf in leaves(tree)]


def page_blocks(pages: DataFrame) -> DataFrame:
    """host, page_id, url, outline and blocks of every page.

    A block has its text, ``at``, its number in the outline, and the number of its article,
    0 outside of articles.  Blocks that are set aside by name are in the outline alone.
    """
    pages = pages.select(F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for host, page_id, url, html in zip(*[c.to_pylist() for c in part.columns], strict=True):
            tree = blocks(html)
            found = [{"text": leaf.text, "at": at, "article": leaf.zone} for at, leaf in enumerate(leaves(tree)) if leaf.zone != ASIDE]
            yield host, page_id, url, outline(tree), found

    return map_slices(pages, rows, "host string, page_id bigint, url string, outline string, blocks array<struct<text:string,at:int,article:int>>")


def templates(outlines: DataFrame, share: float, least: int, wrappers: int) -> DataFrame:
    """(host, wrappers, template) of hosts with ``least`` different pages or more, from (host, outline).

    ``template`` has the places, each as (wrapper, place), whose texts mostly stand on other pages too.
    """
    different = outlines.where(F.col("outline").contains("#")).distinct()
    number = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("outline"), "outline"))
    first = different.withColumn("number", number).where(F.col("number") <= wrappers)
    chosen = first.groupBy("host").agg(F.array_sort(F.collect_list("outline")).alias("wrappers"))
    chosen = chosen.join(different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least), "host").select("host", "wrappers")

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for host, page, wrappers in zip(*[c.to_pylist() for c in part.columns], strict=True):
            digests = [int(leaf.text, 16) for leaf in leaves(outlined(page))]
            for i, wrapper in enumerate(wrappers):
                yield from ((host, i, place, digest) for place, digest in zip(places(page, wrapper), digests, strict=True) if place is not None)

    placed = map_slices(different.join(chosen, "host").select("host", "outline", "wrappers"), rows, "host string, wrapper int, place int, digest bigint")
    counts = placed.groupBy("host", "wrapper", "place", "digest").agg(F.count(F.lit(1)).alias("n"))
    again = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    fixed = counts.groupBy("host", "wrapper", "place").agg(F.sum("n").alias("n"), again.alias("again")).where((F.col("n") >= least) & (F.col("again") > share * F.col("n")))
    return chosen.join(fixed.groupBy("host").agg(F.collect_list(F.struct("wrapper", "place")).alias("template")), "host", "left")


def content(found: list[dict], fixed: set[int]) -> list[dict]:
    """The blocks that are content, if those numbered in ``fixed`` stand in places of the template.

    An article with a text that varies is whole; if a page has none, all its articles are.
    """
    articles = {b["article"] for b in found} - {OPEN}
    articles = {b["article"] for b in found if b["at"] not in fixed} - {OPEN} or articles
    return [b for b in found if b["at"] not in fixed or b["article"] in articles]


def extract_main_text(pages: DataFrame, share: float = 0.5, least: int = 3, wrappers: int = 3) -> DataFrame:
    """page_id, url and the main text of every page, its blocks joined by an empty line.

    A place belongs to the template if more than ``share`` of its texts stand on another
    page of the host too, seen from any of ``wrappers`` pages; pages that are equal
    throughout count once.  Pages are compared by outlines, so their texts are not
    shuffled for it.  A page without content has an empty text, as has a null html; pages
    without a host are treated as one host; repeated rows are kept.
    """
    stored = write_step(page_blocks(pages), "page_blocks")
    template = write_step(templates(stored.select("host", "outline"), share, least, wrappers), "page_templates")

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url, page, found, wrappers, template in zip(*[c.to_pylist() for c in part.columns], strict=True):
            if wrappers is None:
                article = [b for b in found if b["article"] != OPEN]
                alone = 2 * sum(len(b["text"]) for b in article) > sum(len(b["text"]) for b in found)
                found = article if alone else found
            elif found:
                known = {(t["wrapper"], t["place"]) for t in template or ()}
                seen = [places(page, wrapper) for wrapper in wrappers]
                found = content(found, {at for at, counterparts in enumerate(zip(*seen, strict=True)) if not known.isdisjoint(enumerate(counterparts))})
            yield page_id, url, "\n\n".join(b["text"] for b in found)

    compared = stored.join(template, "host", "left").select("page_id", "url", "outline", "blocks", "wrappers", "template")
    return map_slices(compared, rows, "page_id bigint, url string, text string")
