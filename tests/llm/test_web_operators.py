"""Page texts and URL rules on small pages made up here."""

from __future__ import annotations

import pytest

from tidewater.llm.html import extract_main_text, main_text
from tidewater.llm.urls import judge_urls

PROSE = "This paragraph is long enough, has commas, and says something of interest to readers."


def page(body: str) -> str:
    return f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>{body}</body></html>'


@pytest.mark.parametrize(("body", "text"), [
    (f'<nav><a href="/">Home</a></nav><article><h1>Head &amp; line</h1><p>{PROSE}<br>  More\n text.<p><b>Short.</article><footer>&copy; me</footer>', f"Head & line\n{PROSE} More text.\nShort."),
    (f'<div id="menu"><ul><li><a>One</a><li><a>Two</a></ul></div><div class="content"><h2>Head</h2><p>{PROSE}</p><p>{PROSE}</p></div><div class="sidebar"><p>{PROSE}</p></div>', f"Head\n{PROSE}\n{PROSE}"),
    (f'<header><p>Site</p></header><main><section><p>{PROSE}</p></section><section><p>{PROSE}</p><form><p>Your name</p></form></section></main><section id="comments"><p>{PROSE} {PROSE}</p></section>', f"{PROSE}\n{PROSE}"),
    (f'<article><p>{PROSE}</p><div class="ad-box">Buy, now, or never, this is a long advert.</div><aside>Note</aside><ul><li>First<li>Second</ul></article>', f"{PROSE}\nFirst\nSecond"),
    (f'<div class="content has-sidebar"><p>{PROSE}</p><p>{PROSE}</p></div><div class="sidebar-left"><p>{PROSE}</p></div>', f"{PROSE}\n{PROSE}"),
    (f'<div class="page sidebar-right"><p>{PROSE}</p><div class="ad-box">Buy now.</div><p>{PROSE}</p></div>', f"{PROSE}\n{PROSE}"),
    (f'<div class="share-free"><div class="elementor-widget-container"><p>{PROSE}</p><p>{PROSE}</p></div></div>', f"{PROSE}\n{PROSE}"),
    (f'<div class="content"><div class="row"><div class="col"><p>{PROSE}</p></div></div><div class="row"><div class="col"><p>{PROSE} 2</p></div></div></div>', f"{PROSE}\n{PROSE} 2"),
    ("".join(f'<div><div><div><p>{PROSE} {i}</p></div></div></div>' for i in range(4)), "\n".join(f"{PROSE} {i}" for i in range(4))),
    (f'<div id="logo"><h1>Site</h1></div><div><div class="head"><h1>Head</h1></div><div class="text"><p>{PROSE}</p><p>{PROSE}</p></div></div>', f"Head\n{PROSE}\n{PROSE}"),
    (f'<article><p>{PROSE}</p><section id="related-work"><h2>Work</h2><p>{PROSE}</p></section><p class="social-policy">{PROSE}</p><div class="related-posts"><p>{PROSE}</p></div><p class="share-now">Share, now!</p></article>', f"{PROSE}\nWork\n{PROSE}\n{PROSE}"),
    ("", ""),
    ("<p>Tiny.</p>", "Tiny."),
])
def test_main_text(body, text):
    assert main_text(page(body)) == text


def layouts(article: list[str], furniture: list[str]) -> list[str]:
    """Usual ways to lay out a page, made up for the test: a heading, then paragraphs, with furniture around and between."""
    head, first, *rest = article
    menu, cookies, teaser, comment, legal = furniture
    paragraphs = "".join(f"<p>{p}</p>" for p in [first, *rest])
    around = '<nav><ul><li><a href="/">{}</a></li></ul></nav><div class="cookie-banner"><p>{}</p></div>{}<div class="sidebar-right"><p>{}</p></div><div id="comments"><p>{}</p></div><footer>{}</footer>'
    bodies = [
        f"<article><h1>{head}</h1>{paragraphs}</article>",
        f'<main><div class="title"><h1>{head}</h1></div><div class="text">{paragraphs}</div></main>',
        f'<div class="content"><h1>{head}</h1>{paragraphs}</div>',
        f'<div class="wrap"><div class="top"><h1>{head}</h1></div><div class="story">{paragraphs}</div></div>',
        f'<div class="grid"><h1>{head}</h1>' + "".join(f'<div class="row"><div class="col"><p>{p}</p></div></div>' for p in [first, *rest]) + "</div>",
        f"<table><tr><td><h1>{head}</h1>{first}<br>" + "".join(f"<p>{p}</p>" for p in rest) + "</td></tr></table>",
    ]
    return [page(around.format(menu, cookies, body, teaser, comment, legal)) for body in bodies]


def test_articles_are_whole_on_many_layouts():
    article = ["heading", *(" ".join(f"word{i}x{j}," for j in range(30)) for i in range(5))]
    furniture = ["menu", "cookies, and more cookies, are good for you and for us", f"teaser {PROSE}", f"comment {PROSE}", "legal"]
    wanted, unwanted = set(" ".join(article).split()), set(" ".join(furniture).split())
    for html in layouts(article, furniture):
        found = main_text(html).split()
        assert set(found) == wanted and not unwanted & set(found), html


def test_odd_pages(spark):
    deep, long = "<div>" * 3000 + PROSE, f"<p>{PROSE}</p>" * 20_000
    assert main_text(long) == "\n".join([PROSE] * 20_000)
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
    rows = [(1, None, "a"), (2, "", "b"), (3, "plain words only", "c"), (4, deep, "d"), (5, "<p>", None), (6, "<script>x", "e")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert {r.row.page_id: r.text for r in found} == {1: "", 2: "", 3: "plain words only", 4: PROSE, 5: "", 6: ""}
    assert [r.row.text for r in found] == ["a", "b", "c", "d", None, "e"]


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "block")], "rule string, verdict string")
    expected = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net/?q": ("x.net", "/", "net/", "block"), "https://x.net": ("x.net", "", None, "allow"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "https://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"), "https://example.com/de": ("example.com", "/de", None, "allow"),
        "mailto:a@b.net": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://net/a://b.com/": ("net", "/a://b.com/", "net/", "block"),
    }
    urls = spark.createDataFrame([(u, "old") for u in [*expected, "https://x.net/?q"]], "url string, rule string")
    rows = judge_urls(urls, rules).collect()
    assert len(rows) == len(expected) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(urls, rules.limit(0), default="block").collect()} == {"block"}


def test_url_rules_run_without_python(spark):
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    plan = judge_urls(spark.createDataFrame([("a",)], "url string"), rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
