"""Article extraction on small pages made up for the test."""

import pytest

from tidemark.llm.main_text import extract_main_text, main_text

PARAGRAPH = "A sentence with several words, a comma, and an end that makes it long enough to count."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body><nav><a href=/>Home</a></nav></body></html>", ""), ("just text", "just text"),
    ("<article><h1>T &amp; T</h1><p><b>One\n two<br><p>three&nbsp;<i>fo</i>ur</article><footer>x</footer>", "T & T\nOne two\nthree four"),
    ("<article><p>a<script>var t='</p>';</script>b<!-- <p> --></p><style>p{}</style><div class=ad>Buy</div><p>1 < 2</p>", "ab\n1 < 2"),
    (f"<div id='side-menu'><p>{PARAGRAPH}</p></div><div><p>{PARAGRAPH}</p><ul><li>x<li>y</ul></div><div class='user comments'><p>{PARAGRAPH}</p></div>",
     f"{PARAGRAPH}\nx\ny"),
    (f"<header>Site</header><main><header><h1>Title</h1></header><p>{PARAGRAPH}</p><form><p>Mail</p></form><aside>More</aside></main>", f"Title\n{PARAGRAPH}"),
    (f"<article><p title='a > b'>{PARAGRAPH}</p><p>cut <a href='/x", f"{PARAGRAPH}\ncut"),
    ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + f"<p>{PARAGRAPH}", PARAGRAPH),
])
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html", [
    "<form id=aspnetForm><nav>Menu</nav><article><p>{0}</article></form>",
    "<form><div><p>{0}</div></form>",
    "<div class='layout has-sidebar'><main><p>{0}</main><div class=sidebar><p>Also read this.</div></div>",
    "<div class='layout has-sidebar'><div><p>{0}</div><div class=sidebar><p>Also read this.</div></div>",
    "<main class=has-sidebar><p>{0}</main>",
    "<html><head><meta charset=utf-8><title>T</title><body><article><p>{0}</article>",
    "<head><link rel=icon href=x><div><p>{0}</div>",
    "<head><title>T</title>{0}",
    "<article><p>{0}</article><div id=comments><article class=comment><p>{0} {0} {0}</article></div>",
    "<div><p>{0}</div><div id=comments><p>{0} {0} {0}</div>",
])
def test_wrappers_are_not_furniture(html):
    assert main_text(html.format(PARAGRAPH)) == PARAGRAPH


@pytest.mark.parametrize("html, text", [
    ("<div class=content><div class=row><div class=col><p>{0}<p>{0}</div><div class=col><p>Left.</div></div>"
     "<div class=row><div class=col><p>{0}</div></div></div>", "{0}\n{0}\nLeft.\n{0}"),
    ("<div><h1>A title</h1><ul><li><a href=/a>Tag</a></ul><div><p>{0}<p>{0}</div></div>", "A title\n{0}\n{0}"),
    ("<div><section><p>{0}<p>{0}<p>{0}</section><section><h2>Short</h2><div>Yes</div></section></div>", "{0}\n{0}\n{0}\nShort\nYes"),
])
def test_all_rows_and_sections_without_article(html, text):
    assert main_text(html.format(PARAGRAPH)) == text.format(PARAGRAPH)


@pytest.mark.parametrize("html", [
    "<article><p>Short.</article><div class=ad><p>{0} {0}<p>{0}</div>",
    "<div class='ad banner'><p>{0} {0}<p>{0}</div><div><p>Short.</div>",
    "<article><p>Short.<div class=notice><p>{0}</div></article>",
    "<div id=page><div class=cookie-notice>{0}</div><p>Short.</p><div class=sidebar><p>{0}</div></div>",
    "<article><p>Short.</article><div class=related><article><p>{0}</article><article><p>{0}</article></div>",
    "<article><p>Short.<section id=comments>" + "<article class=comment><p>{0}</article>" * 15 + "</section></article>",
    "<div><p>Short.</div><ol class=comment-list>" + "<li><p>{0}" * 15 + "</ol>",
    "<div class=with-comments><main><p>Short.</main><div id=disqus_thread>{0}</div></div>",
])
def test_furniture_goes_whatever_its_length(html):
    assert main_text(html.format(PARAGRAPH)) == "Short."


def test_names_that_mark_everything_mark_nothing():
    html = "".join(f"<div class='text widget'><p>{i} {PARAGRAPH}</p></div>" for i in range(5))
    assert main_text(f"<div>{html}</div>") == "\n".join(f"{i} {PARAGRAPH}" for i in range(5))


def test_table(spark):
    rows = [(1, "u", f"<article><p>{PARAGRAPH}</article>", "x"), (1, "u", f"<article><p>{PARAGRAPH}</article>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [r.text for r in extract_main_text(pages).collect()] == [PARAGRAPH, PARAGRAPH, ""]
    assert extract_main_text(pages.limit(0)).count() == 0
