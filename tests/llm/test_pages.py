"""Main text of pages that the test writes around known paragraphs."""

import pytest

from feedloom.llm import pages

LONG = "A paragraph with enough words in it that nobody would take it for a menu or a notice, and some more."
BODY = ["The title", LONG, "Short.", LONG + " & so on", "The end."]


def marked(parts):
    return ("<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site name</h1></header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>" + LONG + "</div><article class=post><header><h1>" + parts[0] + "</h1></header><p><b>" + parts[1] +
            "<br><p>" + "</p><div class=ad>Buy this!</div><p>".join(p.replace("&", "&amp;") for p in parts[2:]) +
            "</p><section id='comments'><p>" + LONG * 9 + "</p></section></article><aside>" + LONG * 5 + "</aside><footer>&copy; x</footer>")


def plain(parts):
    return ("<body><ul><li><a href=1>First link of the menu</a><li><a href=2>Second link</a></ul><h2>" + parts[0] + "</h2><div>" +
            "</div><div>".join(p.replace("&", "&#38;") for p in parts[1:]) +
            "</div><script>if (a < b) { '</div>' }</script><form><p>" + LONG + "</p></form><div id=footer>" + LONG)


@pytest.mark.parametrize("page", [marked, plain])
def test_article_is_kept_whole(page):
    assert pages.main_text(page(BODY)) == "\n\n".join(BODY)


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>", ""), ("no markup &lt;at all", "no markup <at all"), ("<article>a<br>b\n &nbsp;c<p>d", "a b c\n\nd"),
    ("<nav>x</nav>", ""), ("<div class='ad'>x</div><article><p>y</article>", "y"), ("<p>cut of", "cut of"),
])
def test_odd_pages(html, text):
    assert pages.main_text(html) == text


def test_every_row_has_a_text(spark):
    long_page = marked(["Title"] + [LONG] * 20_000)
    rows = [("u", 1, marked(BODY), "t"), ("u", 1, marked(BODY), "t"), (None, 2, None, None), ("v", 3, long_page, "")]
    frame = spark.createDataFrame(rows, "url string, page_id long, html string, text string")
    got = sorted(tuple(r) for r in pages.extract_main_text(frame).collect())
    kept = "\n\n".join(BODY)
    assert got[:2] == [(1, "u", kept, len(kept))] * 2 and got[2] == (2, None, "", 0)
    assert got[3][3] == len("Title") + 20_000 * (len(LONG) + 2)
    assert pages.extract_main_text(frame.limit(0)).count() == 0
