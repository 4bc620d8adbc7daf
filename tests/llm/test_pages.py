import time

import pytest

from sensorflow.llm import extraction, jobs

PROSE = "This sentence is long enough to count as prose, and the next one is too. It ends here."
SCHEMA = "page_id long, url string, html string, text string, host string, path long, salt int"


def test_article_without_what_surrounds_it():
    """A made-up page that holds one of each kind of clutter."""
    html = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style><script>var x = "<p>No</p>";</script></head>
    <body class="has-sidebar single-comments"><header><a href="/">No</a></header><nav>No</nav><div class="cookie-notice">No.</div>
    <form action="/">No</form><div class="layout"><article><h1>A&nbsp;title &amp; more</h1><!-- <p>No</p> --><p>First
       <b>wor</b>ds,<br>and &lt;more&gt; &#233; <a title="a > b" href='x'>linked</a>.<p>{PROSE}<div class="ad-box">No.</div><ul><li>Milk<li>Eggs</ul>
    <section id="comments"><article>No, a reader's remark. {PROSE}</article></section></article><aside>No</aside><div class="sideBar sidebar">No</div>
    </div><footer>&copy; No</footer></body></html>"""
    assert extraction.main_text(html) == f"A title & more\nFirst words, and <more> é linked.\n{PROSE}\nMilk\nEggs"


def test_pages_without_an_article_element():
    html = f"""<body><div id="top">Site name</div><div><a href="/">Home</a> <a href="/a">About</a></div><div class="x1"><div class="post-header">
    <h1>Title</h1>by Anna</div><div><p>{PROSE}</p><p>Short.</p></div></div><div class="bottom">© 2024 Example. All rights reserved.</div></body>"""
    assert extraction.main_text(html) == f"Title\n{PROSE}\nShort."


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("  \n", ""), ("just 3 < 4 & 5", "just 3 < 4 & 5"), ("<nav>menu</nav>", ""), ("<p>One<p>Two</div>Three", "One\nTwo\nThree"),
    ('<p>One <a href="x>Two</a> <p>Three', "One Two\nThree"), ("<p>One<!-- Two", "One"), ("<p>One<script>Two", "One"), ("<p></p><div> </div>", ""),
    ("<form><h1>Title</h1><p>In a page that is one form.</p></form>", "Title\nIn a page that is one form."),
])
def test_odd_pages(html, text):
    assert extraction.main_text(html) == text


def test_broken_pages_take_no_more_than_linear_time():
    for part in ('<a "', "<div>", '<a x="', "<!", "</p", "<p>x", "<script", "<"):
        start = time.perf_counter()
        extraction.main_text(part * 50_000 + ">")
        assert time.perf_counter() - start < 20


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages of one host whose article stands in the same place, one of them under a long discussion without any mark."""
    page = lambda i, body, talk: f'<div class="c{i}"><div class="body{i}"><p>{body}</p></div><div class="talk">{talk}</div></div>'
    rows = [(i, f"http://Host.example:80/{i}", page(i, f"{PROSE} {i}", "")) for i in range(5)]
    rows += [(5, "https://user@host.example/5?x", page(5, "A short text.", PROSE * 3)), (6, "not a url", page(6, "A short text.", PROSE * 3))]
    rows += [(7, "http://host.example/7", f"<article>{PROSE}</article>"), (8, None, None), (9, "http://host.example", ""), rows[0]]
    return spark.createDataFrame([(*r, "clash", "clash", 1, 2) for r in rows], SCHEMA).repartition(3)


EXPECTED = [(i, f"{PROSE} {i}") for i in (0, 0, 1, 2, 3, 4)] + [(5, "A short text."), (6, f"A short text.\n{PROSE * 3}"), (7, PROSE), (8, ""), (9, "")]


@pytest.mark.parametrize("limit", [extraction.BROADCAST_BYTES, 0])
def test_the_host_decides_where_the_text_is(pages, limit, monkeypatch):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", limit)
    found = extraction.extract_main_text(pages).select("row.page_id", "text").collect()
    assert sorted(map(tuple, found)) == EXPECTED


def test_report_and_no_pages(spark, pages, tmp_path):
    assert extraction.extract_main_text(pages.limit(0)).collect() == []
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = jobs.page_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found.collect()) == [(i, t, len(t)) for i, t in EXPECTED]
