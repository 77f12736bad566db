"""Article texts of web pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from parcelcast.llm.page_text import main_text, page_texts

STORY = "<p>Rain fell, and the river rose.<p>Boats left &amp; came back, late.</p>"
LINES = "Rain fell, and the river rose.\nBoats left & came back, late."

PAGES = {
    "an article among the parts of a site": (
        "<head><title>t</title><style>p{}</style></head><body class='no-sidebar'><header><h1>Site</h1></header><nav><a href=1>A</a></nav>"
        f"<div class=ad>Buy, buy, buy, buy, now</div><article><h1>Flood</h1>{STORY}</article><aside><p>Other, news, here.</p></aside>"
        "<footer>&copy; us</footer>", "Flood\n" + LINES),
    "a page of plain containers": (
        f"<div id=header>Site</div><div class='main-menu'><a>x</a></div><div><h2>Flood</h2>{STORY}<ul><li>one<li>two</ul></div>"
        "<div id=comments><div class=comment><p>I, for one, saw it, too, and, well, yes.</p></div></div>",
        "Flood\n" + LINES + "\none\ntwo"),
    "a page in a form": (f"<form><article>{STORY}<section><p>End.</section></article><input name=q></form>", LINES + "\nEnd."),
    "unmarked links": (f"<body><div><a>a</a><a>b</a><a>c</a></div><div>{STORY}</div>", LINES),
    "the head of an article": (f"<article><header class=entry-header><h1>Flood</h1><p>By Ann</p></header>{STORY}</article>", "Flood\n" + LINES),
    "scripts that hold tags": (f"<script>if (a<b) w('</p><nav>')</script><article>{STORY}<script>x='<p>no</p>'</script></article>", LINES),
    "inline elements left open": ("<article><p><b>Bold <i>text<br>here<p>Next\n  line</article>", "Bold text here\nNext line"),
    "a cut page": ("<article><p>One &lt; two<p>Thr", "One < two\nThr"),
    "an open quote": ("<article><p class=\"a>One</p><p>Two</p></article>", "One\nTwo"),
    "hidden parts": (f"<article>{STORY}<p style='display: none'>no</p><p hidden>no</p></article>", LINES),
    "containers named for their layout": (
        f"<div class=page-with-sidebar><div class='content sidebar-right'><h1>Flood</h1>{STORY}{STORY}</div><div class=sidebar>Hot, new, cheap</div></div>",
        f"Flood\n{LINES}\n{LINES}"),
    "the head of an article without its element": (
        f"<div id=header><h1>Site</h1></div><div><div class=post-header><h1>Flood</h1><span>By Ann</span></div>{STORY}</div>", "Flood\n" + LINES),
    "clutter within an article": (
        f"<article><h1>Flood</h1>{STORY}<div class=ad-slot>Buy, now</div><p class=cookie-notice>We use cookies.</p><form>Mail <input></form>"
        f"<div role=alert>Old, browser!</div><ul class=share-buttons><li>Post</ul><p>End.</p><section class=comments><h2>Comments</h2>"
        f"<article class=comment><p>So sad, so, so, sad.</p></article></section></article>", f"Flood\n{LINES}\nEnd."),
    "no tags": ("1 &lt; 2", "1 < 2"),
    "only comments": ("<!-- a --><!-- b", ""),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_long_pages_are_kept_whole():
    page = "<article>" + "<div>" * 2000 + "".join(f"<p>Line {k}, with <b>words" for k in range(20_000)) + "</article>"
    assert main_text(page).count("\n") == 19_999


def test_every_page_has_a_row(spark):
    rows = [(k, "u", page, "x") for k, (page, _) in enumerate(PAGES.values())] + [(99, None, None, None), (0, "u", "", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string").repartition(3)
    found = page_texts(table).collect()
    expected = [(k, text) for k, (_, text) in enumerate(PAGES.values())] + [(99, ""), (0, "")]
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted(expected)
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert page_texts(table.limit(0)).isEmpty()
