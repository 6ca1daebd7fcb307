"""Parsing of captured HTML pages inside Spark tasks.

Spark has no HTML parser, and XPath functions reject real-world markup
(unclosed tags, ``<br>``), so each task parses its pages with the standard
library's ``html.parser`` in ``mapInArrow``: pages arrive as Arrow batches
and leave as rows of raw strings.  Normalisation, numbers and lists are
then native column expressions.  A page that fails to parse yields a row that
says so instead of failing the job.

Only the columns a parser needs (page id, film id, html) are shipped to
Python; filters on kind and status run before, on the JVM side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelcat.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Pages that a task parses before it passes their rows on.
SLICE_PAGES = 32


class Node:
    __slots__ = ("tag", "attrs", "children", "_classes")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []
        self._classes = None

    def classes(self) -> frozenset[str]:
        """The element's CSS classes (split once, then kept)."""
        if self._classes is None:
            self._classes = frozenset((self.attrs.get("class") or "").split())
        return self._classes

    def iter(self) -> Iterator["Node"]:
        """Descendant elements in document order (pre-order), without recursion."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, pred: Callable[["Node"], bool]) -> list["Node"]:
        return [n for n in self.iter() if pred(n)]

    def find(self, pred: Callable[["Node"], bool]) -> "Node | None":
        return next((n for n in self.iter() if pred(n)), None)

    def texts(self) -> list[str]:
        """Text pieces in document order, scripts and styles left out.

        Walked with an explicit stack, so a deeply nested page (unclosed
        tags pile up) cannot exhaust Python's recursion limit."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                if item.tag not in ("script", "style"):
                    stack.extend(reversed(item.children))
            else:
                out.append(item)
        return out

    def text(self) -> str:
        return "".join(self.texts())


class _TreeBuilder(HTMLParser):
    """Builds the element tree; counts open elements per tag name so that an
    end tag with nothing to close is dropped at once, and each element is
    closed at most once (linear work even for badly nested pages).  Elements
    don't know their parents, so a tree is freed as soon as its page is done."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.path = [self.root]
        self.open: dict[str, int] = {}

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.path[-1].children.append(node)
        if tag not in VOID:
            self.path.append(node)
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        if not self.open.get(tag):
            return
        while self.path[-1].tag != tag:
            self.open[self.path.pop().tag] -= 1
        self.open[tag] -= 1
        self.path.pop()

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html(html: str) -> Node:
    """The element tree of one page.  An end tag closes the nearest open
    element of its name and everything still open inside it; a stray end tag
    is ignored; elements left open end with the page.  Entities in text and
    attributes are decoded."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def has_class(cls: str) -> Callable[[Node], bool]:
    """A test for elements carrying the CSS class ``cls``."""
    return lambda n: cls in n.classes()


def is_tag(tag: str, **attrs: str) -> Callable[[Node], bool]:
    """A test for elements named ``tag`` with the given attribute values."""
    return lambda n: n.tag == tag and all(n.attrs.get(k) == v for k, v in attrs.items())


def _first_text(node: Node | None, pred) -> str | None:
    if node is None:
        return None
    found = node.find(pred)
    return found.text() if found is not None else None


# --- list pages --------------------------------------------------------------

LIST_ITEM = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("rank_text", T.StringType()), T.StructField("href", T.StringType()),
    T.StructField("titles", T.ArrayType(T.StringType())), T.StructField("other_title", T.StringType()),
    T.StructField("rating_text", T.StringType()), T.StructField("bd_text", T.StringType()),
    T.StructField("credit_texts", T.ArrayType(T.StringType())), T.StructField("quote", T.StringType()),
    T.StructField("poster_src", T.StringType()),
])


def list_items(page_id: int, html: str) -> list[dict]:
    """Raw fields of each ``ol.grid_view > li``; only its position without a ``.bd`` block."""
    root = parse_html(html)
    rows = []
    position = 0
    for ol in root.find_all(lambda n: n.tag == "ol" and "grid_view" in n.classes()):
        for li in (c for c in ol.children if isinstance(c, Node) and c.tag == "li"):
            position += 1
            bd = li.find(has_class("bd"))
            if bd is None:
                rows.append({"page_id": page_id, "position": position})
                continue
            pic = li.find(has_class("pic"))
            hd = li.find(has_class("hd"))
            link = hd.find(is_tag("a")) if hd is not None else None
            img = pic.find(is_tag("img")) if pic is not None else None
            credit = next((p for p in bd.find_all(is_tag("p")) if "quote" not in p.classes()), None)
            quote = _first_text(li, has_class("inq"))
            if quote is None:
                quote_p = li.find(has_class("quote"))
                quote = _first_text(quote_p, is_tag("span"))
            rows.append({
                "page_id": page_id, "position": position,
                "rank_text": _first_text(pic, is_tag("em")),
                "href": link.attrs.get("href") if link is not None else None,
                "titles": [t.text() for t in hd.find_all(has_class("title"))] if hd is not None else [],
                "other_title": _first_text(hd, has_class("other")),
                "rating_text": _first_text(li, has_class("rating_num")),
                "bd_text": " ".join(bd.texts()),
                "credit_texts": credit.texts() if credit is not None else None,
                "quote": quote,
                "poster_src": img.attrs.get("src") if img is not None else None,
            })
    return rows


# --- detail pages -------------------------------------------------------------

DETAIL = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("movie_id", T.StringType()),
    T.StructField("year_span", T.StringType()), T.StructField("info_text", T.StringType()),
    T.StructField("directors", T.ArrayType(T.StringType())), T.StructField("actors", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StringType())), T.StructField("runtime_span", T.StringType()),
    T.StructField("imdb_href", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("poster_src", T.StringType()),
])


def detail_page(page_id: int, movie_id: str, html: str) -> list[dict]:
    """Raw fields of a detail page; nothing when it has no ``#info`` block."""
    root = parse_html(html)
    info = root.find(lambda n: n.attrs.get("id") == "info")
    if info is None:
        return []
    content = root.find(lambda n: n.attrs.get("id") == "content")
    year = None
    if content is not None:
        year = _first_text(content, lambda n: n.tag == "span" and "year" in n.classes())
    imdb = info.find(lambda n: n.tag == "a" and "imdb.com" in n.attrs.get("href", ""))
    mainpic = root.find(lambda n: n.attrs.get("id") == "mainpic")
    img = mainpic.find(is_tag("img")) if mainpic is not None else None
    return [{
        "page_id": page_id, "movie_id": movie_id, "year_span": year, "info_text": info.text(),
        "directors": [a.text() for a in root.find_all(is_tag("a", rel="v:directedBy"))],
        "actors": [a.text() for a in root.find_all(is_tag("a", rel="v:starring"))],
        "genres": [s.text() for s in root.find_all(is_tag("span", property="v:genre"))],
        "runtime_span": _first_text(root, is_tag("span", property="v:runtime")),
        "imdb_href": imdb.attrs.get("href") if imdb is not None else None,
        "summary": _first_text(root, is_tag("span", property="v:summary")),
        "poster_src": img.attrs.get("src") if img is not None else None,
    }]


# --- comment pages ------------------------------------------------------------

COMMENT = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("movie_id", T.StringType()), T.StructField("user_name", T.StringType()),
    T.StructField("rating_class", T.StringType()), T.StructField("rating_title", T.StringType()),
    T.StructField("time_title", T.StringType()), T.StructField("time_text", T.StringType()),
    T.StructField("content", T.StringType()),
])


def comment_items(page_id: int, movie_id: str, html: str) -> list[dict]:
    """Raw fields of each ``.comment-item`` in page order."""
    root = parse_html(html)
    rows = []
    for pos, item in enumerate(root.find_all(has_class("comment-item")), start=1):
        info = item.find(has_class("comment-info"))
        user = info.find(is_tag("a")) if info is not None else None
        rating = info.find(has_class("rating")) if info is not None else None
        ctime = item.find(has_class("comment-time"))
        content = _first_text(item, has_class("comment-content"))
        if content is None:
            content = _first_text(item, has_class("short"))
        rows.append({
            "page_id": page_id, "position": pos, "movie_id": movie_id,
            "user_name": user.text() if user is not None else None,
            "rating_class": rating.attrs.get("class") if rating is not None else None,
            "rating_title": rating.attrs.get("title") if rating is not None else None,
            "time_title": ctime.attrs.get("title") if ctime is not None else None,
            "time_text": ctime.text() if ctime is not None else None,
            "content": content,
        })
    return rows


# --- running parsers in Spark tasks ------------------------------------------

PARSED_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("list_item", LIST_ITEM), T.StructField("detail", DETAIL), T.StructField("comment", COMMENT),
    T.StructField("error", T.StringType()),
])


def page_records(page_id: int, kind: str, movie_id: str, html: str) -> list[dict]:
    """The raw records of one page by its kind, each wrapped in the struct of
    that kind (list item, detail or comment)."""
    if kind == "list":
        return [{"page_id": page_id, "kind": kind, "list_item": r} for r in list_items(page_id, html)]
    if kind == "detail":
        return [{"page_id": page_id, "kind": kind, "detail": r} for r in detail_page(page_id, movie_id, html)]
    if kind == "comments":
        return [{"page_id": page_id, "kind": kind, "comment": r} for r in comment_items(page_id, movie_id, html)]
    return []


def parsed_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema, carry: list[str], parse: Callable[..., list[dict]]) -> Iterator[pa.RecordBatch]:
    """The rows of all pages, at most ``SLICE_PAGES`` pages at a time: what a task
    holds as Python objects doesn't grow with the batches that Spark hands over."""

    def parsed(page_id: int, kind: str, movie_id: str, html: str) -> list[dict]:
        try:
            return parse(page_id, kind, movie_id, html)
        except Exception as problem:
            return [{"page_id": page_id, "kind": kind, "error": f"{type(problem).__name__}: {problem}"}]

    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_PAGES):
            part = batch.slice(start, SLICE_PAGES)
            columns = [part.column(c).to_pylist() for c in ("page_id", "kind", "movie_id", "html")]
            extra = [dict(zip(carry, values)) for values in zip(*[part.column(c).to_pylist() for c in carry])]
            rows = [
                {**row, **(extra[i] if extra else {})}
                for i, page in enumerate(zip(*columns)) for row in parsed(*page)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def parse_pages(pages: DataFrame, carry: list[str] = (), parse: Callable[..., list[dict]] = page_records) -> DataFrame:
    """Pages of every kind parsed in one pass (``page_id, kind, movie_id, html``).

    ``carry`` columns (computed on the JVM side beforehand) are copied onto
    each row a page yields.  A page whose parser fails yields one row with its
    ``page_id`` and ``error``, and the other pages go on."""
    ship_package(pages.sparkSession)
    out_schema = T.StructType(list(PARSED_PAGE.fields) + [pages.schema[c] for c in carry])
    arrow_schema = to_arrow_schema(out_schema)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parsed_batches(it, arrow_schema, carry, parse)

    return pages.select("page_id", "kind", "movie_id", "html", *carry).mapInArrow(batches, out_schema)
