"""Pages rendered here from known rows give those rows back."""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from reelcat import schemas
from reelcat.sources import pages as html_pages

# Made-up films, people and comments rendered into pages for these tests.
LIST_PAGE = """<html><body><ol class="grid_view">
<li><div class="item"><div class="pic"><em class="">1</em>
<a href="https://films.example/subject/101/"><img alt="x" src="https://img.example/p101.jpg"></a></div>
<div class="info"><div class="hd"><a href="https://films.example/subject/101/" class="">
<span class="title">海上&nbsp;钢琴</span><span class="title">&nbsp;/&nbsp;Piano &amp; Sea</span>
<span class="other">&nbsp;/&nbsp;别名</span></a></div>
<div class="bd"><p class="">导演: 甲某&nbsp;&nbsp;&nbsp;主演: 乙某 / 丙某<br>
1998&nbsp;/&nbsp;意大利&nbsp;/&nbsp;剧情 音乐</p>
<div class="star"><span class="rating_num" property="v:average">9.3</span><span>123456人评价</span></div>
<p class="quote"><span class="inq">每个人都要走一条自己的路。</span></p></div></div></div></li>
<li><div class="item">an item without a body block</div></li>
<li><div class="item"><div class="pic"><em>2</em></div>
<div class="info"><div class="hd"><a href="https://films.example/subject/102/"><span class="title">无图</span></a></div>
<div class="bd"><p>导演: 丁某 2001 / 日本 / 动画</p><span class="rating_num">8.8</span><span>99人评价</span></div></div></div></li>
</ol><script>var s = "</p>";</script></body></html>"""

DETAIL_PAGE = """<html><body><div id="content"><h1><span>海上钢琴</span> <span class="year">(1998)</span></h1>
<div id="mainpic"><a><img src="https://img.example/big101.webp"></a></div>
<div id="info"><span><span class='pl'>导演</span>: <span class='attrs'><a href="/c/1/" rel="v:directedBy">甲某</a></span></span><br/>
<span><span class='pl'>编剧</span>: <span class='attrs'><a href="/c/2/">戊某</a> / <a href="/c/3/">己某</a></span></span><br/>
<span class="actor"><span class='pl'>主演</span>: <span class='attrs'><a rel="v:starring">A1</a> / <a rel="v:starring">A2</a> /
<a rel="v:starring">A3</a> / <a rel="v:starring">A4</a> / <a rel="v:starring">A5</a> / <a rel="v:starring">A6</a></span></span><br/>
<span class="pl">类型:</span> <span property="v:genre">剧情</span> / <span property="v:genre">音乐</span><br/>
<span class="pl">制片国家/地区:</span> 意大利<br/>
<span class="pl">语言:</span> 英语 / 意大利语<br/>
<span class="pl">片长:</span> <span property="v:runtime" content="165">165分钟</span><br/>
<span class="pl">IMDb:</span> <a href="https://www.imdb.com/title/tt0120731" target="_blank">tt0120731</a><br>
</div></div><span property="v:summary">　　一个故事。</span></body></html>"""

COMMENT_PAGE = """<html><body>
<div class="comment-item"><div class="comment"><h3><span class="comment-info"><a href="/u/1">看客&nbsp;一</a>
<span class="allstar50 rating" title="力荐"></span>
<span class="comment-time " title="2021-03-04 05:06:07">2021-03-04</span></span></h3>
<p class="comment-content"><span class="short">好看 &amp; 感人</span></p></div></div>
<div class="comment-item"><div class="comment"><h3><span class="comment-info"><a href="/u/2">看客二</a>
<span class="comment-time">2022-01-02 03:04</span></span></h3><span class="short">一般</span></div></div>
</body></html>"""

CHALLENGE = '<html><form name="sec" action="/verify"></form></html>'


def pages(spark):
    at = dt.datetime(2024, 6, 1)
    rows = [
        (1, "https://films.example/top250?start=0&filter=", "list", None, 200, at, LIST_PAGE),
        (2, "https://films.example/subject/101/", "detail", "101", 200, at, DETAIL_PAGE),
        (3, "https://films.example/subject/101/comments?status=P", "comments", "101", 200, at, COMMENT_PAGE),
        (4, "https://films.example/subject/102/", "detail", "102", 200, at, CHALLENGE),
        (5, "https://films.example/subject/103/", "detail", "103", 503, at, ""),
        (6, "https://films.example/top250?start=25&filter=", "list", None, 200, at, "<ol class='grid_view'><li><div"),
    ]
    return spark.createDataFrame(rows, schemas.CAPTURED_PAGES)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_deeply_nested_page_is_still_read(spark):
    """Thousands of unclosed tags before the list must not lose the page."""
    from reelcat.sources import pages as html_pages

    deep = "<div>" * 5000 + LIST_PAGE
    rows = html_pages.list_items(1, deep)
    assert [r["rank_text"] for r in rows if "rank_text" in r] == ["1", "2"]
    assert "导演: 甲某" in " ".join(rows[0]["credit_texts"])


def test_stray_end_tags_are_ignored_quickly():
    """Many end tags with nothing to close neither fail nor take long."""
    import time

    from reelcat.sources import pages as html_pages

    page = "<div>" * 3000 + "</span>" * 20000 + LIST_PAGE + "</div>" * 10
    start = time.perf_counter()
    rows = html_pages.list_items(1, page)
    assert time.perf_counter() - start < 5
    assert [r["rank_text"] for r in rows if "rank_text" in r] == ["1", "2"]


def test_rows_are_passed_on_before_a_whole_batch_is_parsed():
    """A made-up batch of 1,000 pages, every second of them without rows."""
    parsed = []

    def parse(page_id, kind, movie_id, html):
        parsed.append(page_id)
        return [{"page_id": page_id, "kind": kind}] if page_id % 2 else []

    batch = pa.RecordBatch.from_pylist([{"page_id": i, "kind": "list", "movie_id": None, "html": "x"} for i in range(1_000)])
    found = html_pages.parsed_batches(iter([batch]), to_arrow_schema(html_pages.PARSED_PAGE), [], parse)
    first = next(found)
    assert len(parsed) == html_pages.SLICE_PAGES and first.num_rows == len(parsed) // 2
    assert [*first["page_id"].to_pylist(), *(i for b in found for i in b["page_id"].to_pylist())] == list(range(1, 1_000, 2))


def test_a_page_is_freed_as_soon_as_it_is_done():
    gc.collect()
    gc.disable()
    try:
        html_pages.parse_html("<div><p>text</p><ul><li>open</ul></b>" * 50)
        assert gc.collect() < 50
    finally:
        gc.enable()
