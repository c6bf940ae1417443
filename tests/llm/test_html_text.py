"""Main texts of made-up pages in several layouts."""

import numpy as np
import pytest

from basketry.llm.html_text import content_lines, extract_main_text, main_text

LONG = "The committee met on Tuesday and agreed, after a long debate, to rebuild the old bridge. " * 2
ARTICLE = f"<h1>Bridge &amp; road</h1><p>{LONG}</p><p>It was late.</p><p>{LONG}<a href=/x>more</a></p>"
TEXT = "\n".join(["Bridge & road", LONG.strip(), "It was late.", f"{LONG}more"])
MENU = "<ul>" + "".join(f"<li><a href=/{w}>{w}</a></li>" for w in "home news sport money".split()) + "</ul>"

PAGES = {
    "article element": f"<body><nav>{MENU}</nav><header><h1>The Daily</h1></header><article>{ARTICLE}"
                       f"</article><aside>{LONG}</aside><footer>{LONG}</footer>",
    "plain containers": f"<div>{MENU}</div><div><div>{ARTICLE}</div></div><div>{MENU}</div>",
    "named side parts": f"<body class='has-sidebar'><div id=cookieNotice>{LONG}</div>"
                        f"<div class='entry-content'>{ARTICLE}</div><div class='right-sidebar'>{LONG}"
                        f"</div><div class=ad>{LONG}</div>",
    "comments longer than the article":
        f"<main><div>{ARTICLE}</div><section id=comments><h2>Comments</h2>"
        + f"<article class='comment-body'><p>{LONG}</p></article>" * 9 + "</section></main>",
    "form, script and comment markup":
        f"<head><title>T</title><script>var a='</p><p>{LONG}';</script></head><article>{ARTICLE}"
        f"<form>Your mail <input name=m><button>Send</button></form><!-- {LONG} --></article>",
    "headline above the text": f"<div>{MENU}</div><h1>Bridge &amp; road</h1>"
                               f"<div>{ARTICLE.split('</h1>')[1]}</div><div>{MENU}</div>",
    "unclosed elements": "<article>" + ARTICLE.replace("</p>", "") + f"</article><footer>{LONG}",
    "page within a form": f"<form><div>{MENU}</div><div><article>{ARTICLE}</article></div></form>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_article_without_its_surroundings(layout):
    assert main_text(PAGES[layout]) == TEXT


def test_odd_pages_have_defined_texts(spark):
    htmls = [None, "", "no markup  at\nall", "<p>", "<article><p>a<br>b&nbsp;c</p></article>",
             "<article>" + "<p>x y</p>" * 3000 + "</article>", "<nav>menu</nav>", "</div></p>< & <"]
    pages = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(htmls)],
                                  "page_id long, html string, text string")
    got = {r["page_id"]: r for r in extract_main_text(pages.unionAll(pages)).collect()}
    texts = [got[i]["text"] for i in range(len(htmls))]
    assert texts == ["", "", "no markup at all", "", "a b c", "\n".join(["x y"] * 3000), "", "< & <"]
    assert [got[i]["n_chars"] for i in range(len(htmls))] == list(map(len, texts))
    assert extract_main_text(pages.limit(0)).count() == 0


def test_short_lines_between_long_ones_are_content():
    high = content_lines(np.array([2.0] * 8 + [90.0, 5.0, 80.0, 100.0] + [3.0] * 8))
    assert high[8:12].all()
    assert not high[:7].any() and not high[13:].any()
