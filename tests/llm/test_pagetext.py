"""Main text of web pages; all pages here are made up for the tests."""

from __future__ import annotations

import time

import pytest

from nextwatch.llm.pagetext import extract_pages, main_text

FIRST = "The harbour was quiet when the last ferry came in, and nobody on the pier had expected it to come at all."
SECOND = "Its captain, a woman of sixty, said that the engine had failed twice & that the tide had done the rest of the work."
THIRD = "By morning the whole town knew, and the baker had already named a loaf after the boat and its tired crew."
BODY = f"<p>{FIRST}</p><p>{SECOND.replace('&', '&amp;')}</p><p>{THIRD}</p>"
TEXT = f"{FIRST}\n{SECOND}\n{THIRD}"
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "World", "Sports", "Weather", "Contact")) + "</ul>"
COMMENTS = f"<div id='comments'><h3>12 comments</h3><div class='comment'><p>{FIRST[::-1]}</p><p>{SECOND[::-1]}</p></div></div>"

PAGES = {
    "semantic tags": f"<body><header>Daily News</header><nav>{MENU}</nav><main><article><h1>Late ferry</h1>{BODY}</article>"
                     f"<aside><p>{THIRD[::-1]}</p></aside></main>{COMMENTS}<footer>&copy; Daily News</footer></body>",
    "headline in a header": f"<body><article><header><h1>Late ferry</h1></header>{BODY}<footer>Filed under: sea</footer>"
                            f"<form><p>Write to us</p><textarea>{FIRST}</textarea></form></article></body>",
    "named divisions": f"<body class='has-sidebar'><div class='site-header'>Daily News</div><div id='nav-menu'>{MENU}</div>"
                       f"<div class='cookie-notice'><p>We use cookies on this page. {FIRST}</p></div><div class='c1'><h1>Late ferry</h1>"
                       f"{BODY}</div><div class='sidebar'><p>{THIRD}</p></div>{COMMENTS}<div class='footer'>Imprint</div></body>",
    "no names at all": f"<body><div><div>{MENU}</div><div><h1>Late ferry</h1>{BODY}</div><div>{MENU}</div><div>Imprint</div></div></body>",
    "sections beside each other": f"<body><div>{MENU}</div><div><h1>Late ferry</h1><div><p>{FIRST}</p><p>{SECOND.replace('&', '&amp;')}</p></div>"
                                  f"<div><p>{THIRD}</p></div></div><div><a href='/'>Up</a></div></body>",
    "unclosed and cut off": f"<html><head><title>x</title><script>var t='</p><article>';</script><style>p{{}}</style><body><nav>{MENU}</nav>"
                            f"<!-- <article>no</article> --><article><h1>Late ferry</h1><p><b>{FIRST}<br><p>{SECOND}<p>{THIRD}",
}


@pytest.mark.parametrize("name", PAGES)
def test_finds_the_article_in_every_layout(name):
    assert main_text(PAGES[name]) == f"Late ferry\n{TEXT}"


def test_blocks_white_space_and_references():
    html = ("<article><p>one\n two\t<i>thr</i>ee&nbsp;&#233;&lt;b&gt;</p>four<br>five<ul><li>six</li><li><a href='#'>seven</a></ul>"
            "<table><tr><td>a<td>b<tr><td>c</table><p title='a > b'>3 < 4 &am</p><p> </p></article>")
    assert main_text(html) == "one two three é<b>\nfour five\nsix\nseven\na b\nc\n3 < 4 &am"


def test_pages_without_an_article():
    assert [main_text(h) for h in (None, "", "   ", "<html></html>", "<script>x</script>", "<!-- open", "<", "plain text")] == \
        ["", "", "", "", "", "", "<", "plain text"]


@pytest.mark.parametrize("html", ["<" * 200_000, "<!--" * 100_000, "<b>" * 50_000 + "x", "<div>" * 50_000 + "x", "<a '" * 100_001,
                                  "<ul><li>" * 30_000, "&" * 200_000, "<p>x</b>" * 50_000, f"<p>{'word ' * 400_000}</p>"])
def test_very_long_and_broken_pages_take_time_in_proportion(html):
    started = time.monotonic()
    main_text(html)
    assert time.monotonic() - started < 20


def test_table_keeps_its_rows_and_other_columns(spark):
    rows = [(1, "u", PAGES["no names at all"], "x"), (1, "u", PAGES["no names at all"], "x"), (2, None, None, None), (None, "v", "<p>é</p>", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_pages(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    whole = f"Late ferry\n{TEXT}"
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", whole, len(whole)), (1, "u", whole, len(whole)), (2, None, "", 0), (None, "v", "é", 1)], key=str)
    assert extract_pages(pages.limit(0)).collect() == []
