"""Pages put together from a known article and known surroundings give the article back. All pages are made up."""

import html
import random
import time

import pytest

from orderlens.llm.main_text import extract_main_text, main_text

AROUND = [
    '<nav><a href="/">Home</a> <a href="/b">News</a></nav>',
    '<div class="site-footer">About us, contact, terms.</div>',
    '<div id="cookieNotice"><p>We use cookies, as everyone does.</p></div>',
    '<section class="post-comments"><p>Nice, I like it, a lot, indeed, very much.</p></section>',
    "<aside><p>Also read this, and that.</p></aside>",
    '<div class="ad ad-300x250">Buy now, pay later.</div>',
    "<form><label>Mail</label><input name=m></form>",
]
OPENINGS = [
    "<article>", "<main>", "<div>", '<div class="content has-sidebar">', '<div class="page no-comments">',
    '<div id="search-and-rescue">', '<section class="notice">', "<div><div class=text>",
]


def article(seed: int) -> list[str]:
    chance = random.Random(seed)
    return [" ".join(chance.choices(["stone", "river,", "a < b", "café", "R&D", "walks."], k=30)) for _ in range(6)]


@pytest.mark.parametrize("opening", OPENINGS)
def test_the_article_comes_back_whatever_holds_it(opening):
    for seed in range(20):
        blocks, chance = article(seed), random.Random(seed)
        inside = "".join(f"<p>{html.escape(b).replace(' ', chance.choice([' ', '  ', chr(10)]))}" for b in blocks)
        closing = "".join(f"</{t.split()[0]}>" for t in reversed(opening.replace(">", "").split("<")[1:]))
        around = chance.sample(AROUND, 4)
        page = f"<html><body>{''.join(around[:2])}{opening}{inside}{closing}{''.join(around[2:])}</body></html>"
        assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    ["<div>a" * 100_000, "<x" * 100_000, "<b>x" * 50_000 + "<p>y" * 50_000, "<div>" * 100_000 + "</p>" * 100_000],
)
def test_time_grows_with_the_page_only(page):
    start = time.monotonic()
    main_text(page)
    assert time.monotonic() - start < 20  # minutes if every tag were compared with all open ones


def test_odd_tables(spark):
    pages = spark.createDataFrame([(None, None, 1), (1, "<p>a", 2), (1, "<p>a", 2)], "page_id long, html string, text int")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", "a", "a"]
    assert extract_main_text(pages.limit(0)).count() == 0
