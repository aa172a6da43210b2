"""Main text of web pages by composite text density.

Text is dense where an article stands: many characters for each tag, few of them
in links. For every element, characters per tag are weighed by how the shares of
links compare with those of the whole page. An element's score is the sum of its
children's densities, and the element with the largest score holds the article.
All of the article or main element around it belongs to it, headings and short
paragraphs included, and so do the articles beside it. Outside that, elements that
are no less dense than the thinnest one on the way from the body to it do, as when
an article is in several parts.
Menus, forms, adverts, notices and the like are left out by their names, however
long they are. Only one that is wrapped around the article itself stays, as a form
around a whole page does: it has all of the page's articles or main headings, and
most of its text outside links. Comments never stay.

Cases: null or empty pages, and pages without text, give an empty text; unclosed
and crossed tags are closed where a browser would; a tag that the page's end cuts
off is no text; text outside any tag counts as the body's; character references are
decoded; every page is read to its end, in time that grows with its length alone.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import ship_package

# Quotes count only right after an equals sign. One that is never closed is a character like any other.
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:-->|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em embed font i img input kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
ITEMS = frozenset("li dt dd".split())
ASIDE = frozenset("nav footer aside form button menu dialog".split())
# Names in an element's class, id or role that mark it as no part of the article. Only whole names count:
# "related-posts" does, "no-sidebar" and "has-comments" tell of the page's layout.
COMMENTS = r"comments?|respond|disqus"
_ASIDE_NAME = (rf"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|sidebar|side|nav[^\W_]*|menu|breadcrumbs?|footer|masthead"
               rf"|{COMMENTS}|cookies?|consent|notices?|alert|newsletter|subscribe|signup|share|sharing|social"
               r"|related|recommended|popup|modal|hidden|contentinfo|complementary|search)")
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|primary|secondary|top|bottom|left|right|post|article|entry|user)[_-]+)?"
    rf"{_ASIDE_NAME}(?:[_-]+(?:{_ASIDE_NAME}|area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list"
    r"|media|posts?|section|slot|stories|thread|unit|widget|wrap|wrapper|articles?|\d+))*(?!\S)", re.I)
COMMENT_NAMES = re.compile(rf"(?:^|[\s_-])(?:{COMMENTS})(?:$|[\s_-])", re.I)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


# Names of an element that is an article, so that a header in it holds the article's title.
ARTICLE_NAMES = re.compile(r"(?<!\S)(?:(?:blog|news)[_-]?)?(?:article|entry|hentry|post|story)(?:[_-]\d+)?(?!\S)", re.I)
# What an article is known by, the surest first.
LANDMARKS = (frozenset(("article", "main")), frozenset(("h1",)), frozenset(("h2",)), frozenset(("p",)))


class Element:
    """An element with its text and child elements in order, and counts over all below it."""

    __slots__ = ("aside", "block", "chars", "content", "density", "landmarks", "link_chars", "link_tags", "name", "parent",
                 "tags", "titled")

    def __init__(self, name: str, parent: Element | None, aside: str = "", titled: bool = False):
        self.name, self.parent, self.aside, self.titled = name, parent, aside, titled
        self.block: Element = parent.block if parent is not None and name in INLINE else self
        self.content: list[str | Element] = []
        self.chars = self.link_chars = self.tags = self.link_tags = self.landmarks = 0
        self.density = 0.0


def _names(attributes: str) -> str:
    return " ".join("".join(groups) for groups in NAMING.findall(attributes))


def _aside(name: str, attributes: str, names: str, inside: Element) -> str:
    """Why an element is an aside: by its tag, as a form, as the header of something, by its names, or as comments."""
    named = None
    if attributes and name not in ("body", "html", "article", "main"):
        named = ASIDE_NAMES.search(names)
        if named and COMMENT_NAMES.search(named.group()):
            return "comments"
    if name in ASIDE:
        return "form" if name == "form" else "tag"
    if named or (attributes and name not in ("body", "html", "article", "main") and HIDDEN.search(attributes)):
        return "named"
    return "header" if name == "header" and inside.name in ("body", "html", "div") else ""


def parse(html: str) -> list[Element]:
    """All elements in page order, the root first."""
    root = here = Element("html", None)
    elements, at, end = [root], 0, len(html)
    unclosed: set[str] = set()
    open_: dict[str, int] = {}

    def close(last: Element) -> Element:
        """Close all open elements up to this one."""
        part = here
        while part is not last.parent:
            open_[part.name] -= 1
            part = part.parent
        return part

    while at < end:
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else end]
        if text:
            here.content.append(text)
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            if open_.get(name):
                above = here
                while above.name != name:
                    above = above.parent
                here = close(above)
        elif name in RAW:
            stop = None if name in unclosed else re.compile(rf"</{name}(?:\s[^>]*)?>", re.I).search(html, at)
            if stop:
                at = stop.end()
            else:
                unclosed.add(name)
                at = html.find("<", at) if name != "script" else end
                at = end if at < 0 else at
        elif name not in ("html", "head"):
            if name not in INLINE and name not in VOID or name == "hr":
                while here.block.name == "p" or (name in ITEMS and here.block.name in ITEMS):
                    here = close(here.block)
            names = _names(attributes) if attributes else ""
            element = Element(name, here, _aside(name, attributes, names, here), bool(ARTICLE_NAMES.search(names)))
            here.content.append(element)
            elements.append(element)
            if name not in VOID and attributes != "/" and not attributes.endswith((" /", '"/', "'/")):
                here = element
                open_[name] = open_.get(name, 0) + 1
    return elements


def _wraps_article(x: Element, body: Element, level: int) -> bool:
    """Whether an aside by name or a form has the page's article in it."""
    return (x.aside == "form" or (x.aside == "named" and level < 2)) and (
        0 < body.landmarks == x.landmarks and 2 * (x.chars - x.link_chars) > body.chars - body.link_chars)


def _heads_article(x: Element) -> bool:
    """Whether a header stands in an article's own element, above its paragraphs, and not over a whole page."""
    inside = x.parent
    return x.aside == "header" and inside.name == "div" and (
        inside.titled or any(isinstance(c, Element) and c.name == "p" for c in inside.content[:200]))


def measure(elements: list[Element]) -> None:
    """Count characters and tags below each element, then set its composite density and whether it's an aside after all."""
    present = {x.name for x in elements}
    level = next((k for k, names in enumerate(LANDMARKS) if names & present), 0)
    for x in reversed(elements):
        x.chars += sum(len(" ".join(t.split())) for t in x.content if isinstance(t, str))
        x.landmarks += x.name in LANDMARKS[level]
        if x.name == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent is not None:
            x.parent.chars += x.chars
            x.parent.tags += x.tags + 1
            x.parent.link_chars += x.link_chars
            x.parent.link_tags += x.link_tags
            x.parent.landmarks += x.landmarks
    body = elements[0]
    links = body.link_chars / max(1, body.chars)
    for x in elements:
        if x.aside and (_wraps_article(x, body, level) or _heads_article(x)):
            x.aside = ""
        if x.chars:
            plain = max(1, x.chars - x.link_chars)
            base = log(x.chars / plain * x.link_chars + links * x.chars + e)
            tags, link_tags, link_chars = max(1, x.tags), max(1, x.link_tags), max(1, x.link_chars)
            weight = log(max(1.0, x.chars / link_chars * tags / link_tags)) / log(base + e - 1)
            x.density = x.chars / tags * weight


def _blocks(x: Element) -> list[Element]:
    """Child elements that are blocks of text or hold them; inline ones are part of their parent's text."""
    return [c for c in x.content if isinstance(c, Element) and not c.aside and c.name not in INLINE]


def article(elements: list[Element]) -> list[Element]:
    """The element with the largest sum of densities, or the article or main element around it, and dense ones beside."""
    within = [x for x in elements if not x.aside]
    open_ = set(map(id, elements[:1]))
    for x in within:
        if x.parent is not None and id(x.parent) in open_:
            open_.add(id(x))
    best = max((x for x in within if id(x) in open_), key=lambda x: sum(c.density for c in _blocks(x)))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    around = next((k for k, x in enumerate(path) if x.name in ("article", "main")),
                  next((k for k, x in enumerate(path) if x.titled and x.name == "div"), 0))
    best, path = path[around], path[around:]
    on_path = set(map(id, path))
    beside = [c for x in path[1:] for c in _blocks(x) if id(c) not in on_path and c.chars > 0 and (
        c.density >= least or (c.name == best.name == "article" and x is best.parent and 2 * c.link_chars < c.chars))]
    chosen = {id(best), *map(id, beside)}
    return [x for x in elements if id(x) in chosen]


def _texts(x: Element, out: list[str]) -> None:
    """Text of an element without its asides; block elements are set off by a space."""
    waiting = [x]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.aside:
            edge = [] if part.name in INLINE else [" "]
            waiting += [*edge, *reversed(part.content), *edge]


def main_text(html: str | None) -> str:
    if not html:
        return ""
    elements = parse(html)
    measure(elements)
    out: list[str] = []
    for x in article(elements):
        _texts(x, out)
    return " ".join(unescape("".join(out)).split())


def extracted(pages: DataFrame, html: str) -> Column:
    """The main text of the pages' html column."""
    ship_package(pages.sparkSession)
    return F.arrow_udf(lambda column: pa.array([main_text(x) for x in column.to_pylist()], pa.string()), "string")(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article on each page, without what surrounds it."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return (pages.select("page_id", "url", extracted(pages, "html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
