"""Pages made up for the test: what belongs to an article, and markup that is odd or never ends."""

import time

import pytest

from tillcast.llm.extraction import main_text

SHORT = "The river rose in the night and the town woke to it. " * 3
ARTICLE = f"<p>{SHORT}</p>"
NOTICE = "<p>" + "We and our partners store small files to improve your visit. " * 40 + "</p>"


@pytest.mark.parametrize("page", [
    f"<article>{ARTICLE}</article><div class='cookie-notice'>{NOTICE}</div>",
    f"<div class=content>{ARTICLE}</div><div class='cookie-notice'>{NOTICE}</div>",
    f"<div class=content>{ARTICLE}</div><aside>{NOTICE}</aside>",
    f"<div class=content>{ARTICLE}</div><div class=sidebar>{NOTICE}</div>",
    f"<div class=content>{ARTICLE}</div><form class=newsletter>{NOTICE}<input name=mail></form>",
    f"<form id=page><div class=menu><a href=/>Home</a></div><main>{ARTICLE}</main></form>",
])
def test_only_what_wraps_the_article_stays(page):
    assert main_text(f"<body>{page}</body>") == SHORT.strip()


def test_titles_and_sibling_articles_stay():
    assert main_text(f"<div class=post><header><h1>Flood</h1></header><div>{ARTICLE * 3}</div></div>").startswith("Flood The river")
    assert main_text(f"<div id=page><header><h1>The Paper</h1></header><div><h2>Flood</h2>{ARTICLE * 3}</div></div>").startswith("Flood")
    both = main_text(f"<body><article><h2>One</h2>{ARTICLE * 5}</article><article><h2>Two</h2><p>A short one.</p></article>")
    assert both.startswith("One") and both.endswith("Two A short one.")


def test_odd_tags_leave_no_markup():
    assert main_text("<article><p title=don't>It stays.</p><p>So</ p> does <a href='x>y'>this</a>.</article>") == "It stays. So does this."
    assert main_text("<p>One <img src=x alt='a > b'>word<br>and <b>an</b>other</p>") == "One word and another"
    assert main_text("<p>Cut off <a href='htt") == "Cut off"
    assert main_text("<ul><li>one<li><p>two<li>three</ul>") == "one two three"


@pytest.mark.parametrize("page", [
    "<a '" * 100_000, "<p a=\"" * 70_000, "<a b='\" c=\"'>" * 30_000, "</a" * 100_000, "<!a" * 100_000, "<svg>" * 60_000,
    "<div>" * 50_000 + "</span>" * 50_000, "<div><i>" * 30_000 + "</i>" * 60_000, "<b>" * 60_000 + "<hr>" * 60_000,
    "<i class='" + "nav-" * 100_000 + "!'>",
])
def test_odd_markup_is_read_in_linear_time(page):
    start = time.process_time()
    assert main_text(page + "</i>") == ""
    assert time.process_time() - start < 5
