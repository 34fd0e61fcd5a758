"""Main text of small made-up pages."""

import itertools

from ledgerlens.llm.html_content import best_region, extract, main_text
from tests.llm.corpus import prose

BODY = "<h1>Head &amp; line</h1>\n<p>First  <b>bold</b>\ntext&nbsp;here.</p><p>Second<br>part &lt;b&gt;<ul><li>x y z</ul><p>It."
WANT = "Head & line\n\nFirst bold text here.\n\nSecond part <b>\n\nx y z\n\nIt."


def page(body, tag="article"):
    return (
        f"<!DOCTYPE html><html><head><title>T t</title><style>p{{}}</style><script>var t='</p> no';</script></head><body>"
        f"<nav><ul><li><a href='/a'>Menu one</a></li><li>Menu two</li></ul></nav><!-- a > b --><div class='ad'>Buy <b>now</b> and save a lot</div>"
        f"<{tag}>{body}</{tag}><div id=\"userComments\"><p>A reader says a lot of words here</p></div><form>Your mail <input></form>"
        f"<footer>&copy; someone and others</footer>"
    )


def test_pages(spark):
    pages = [page(BODY), page(BODY, "div"), page(BODY) + "</body></html>", None, "", "plain text", page(""), page(prose(1, 30_000)), "<p>a < b <i", "<a title='x"]
    rows = [(i, "u", h, i) for i, h in enumerate(pages)]
    found = {r["page"]["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text long")).collect()}
    assert found == dict(enumerate([WANT, WANT, WANT, "", "", "plain text", "", prose(1, 30_000), "a < b <i", "<a title='x"]))
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_best_region():
    for scores in itertools.product((-2, -1, 1, 3), repeat=5):
        start, end = best_region(list(scores))
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a in range(5) for b in range(a + 1, 6))])


def test_nothing_is_cut_at_the_edges():
    advert = f"<div class='ad'><div>{prose(1, 20)}</div></div>"
    costs = {"li": 1.01, "ul": 1.01, "a": 1.01, "div": 1.01}
    body = f"<h1>A headline of five words</h1>{advert}<p>{prose(2, 9)}</p><ul><li><a href='/x'>one</a></li><li>two</li></ul>"
    want = f"A headline of five words\n\n{prose(2, 9)}\n\none\n\ntwo"
    assert extract(page(body), costs) == want
    assert extract(page(body.replace(advert, ""), "div"), costs) == want
    assert extract(page(f"<section>{body}</section>{advert}<p>End</p>"), costs) == want + "\n\nEnd"


def test_wrappers_do_not_hide_the_article():
    for tag in ("article", "main"):
        whole = page(BODY, tag)
        for wrapper in ("div class='sidebar'", "form", "div id='share'", "div class='content has-sidebar'"):
            assert extract(f"<{wrapper}><div class='notice'>{whole}</div></{wrapper.split()[0]}>", {}) == WANT
    assert extract(f"<div class='content has-sidebar'>{BODY}</div>", {}) == WANT
    assert extract(page(f"<div class='entry-header'><h1>Head</h1></div><p>{prose(1, 9)}</p>"), {}) == f"Head\n\n{prose(1, 9)}"
    comment = f"<div id='comments'><article class='comment'>{prose(2, 90)}</article></div>"
    assert extract(page(BODY) + comment, {}) == WANT
    assert extract(f"<form>{page(BODY)}{comment}</form>", {}) == WANT


def test_texts_of_an_article_with_unlucky_names():
    kept = [
        "<p class='notice-period'>Leave after one month.</p>", "<table class='share-prices'><tr><td>ACME 12</td></tr></table>",
        "<div class='menu'><p>Soup, then fish and <a href='/x'>wine</a>.</p></div>", "<blockquote><p>To be.</p><footer>A poet</footer></blockquote>",
    ]
    gone = ["<div class='menu'><a href='/'>Home</a> <a href='/b'>Back</a></div>", "<div class='box notice'>We use cookies</div>", "<footer>Tags</footer>", "<ul class='share'><li><a>Post</a></ul>"]
    want = "Start\n\nLeave after one month.\n\nACME 12\n\nSoup, then fish and wine.\n\nTo be.\n\nA poet\n\nEnd"
    assert extract(page("<p>Start</p>" + "".join(a + b for a, b in zip(kept, gone)) + "<p>End</p>"), {}) == want


def test_scores_find_the_text_of_pages_without_an_article():
    # Neither part has a telling name; the links cost more than their words are worth.
    links = "<div><ul>" + "<li><a href='/a'>Some link</a></li>" * 9 + "</ul></div>"
    text = f"<section><h2>Head</h2><p>{prose(1, 30)}</p><p>{prose(2, 30)}</p></section>"
    costs = {"li": 1.01, "ul": 1.01, "a": 1.01}
    for html in (links + text, text + links, links + text + links):
        assert extract(f"<html><body>{html}</body></html>", costs) == f"Head\n\n{prose(1, 30)}\n\n{prose(2, 30)}"
