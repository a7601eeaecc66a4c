"""Main text of web pages by tree scoring.

Paragraphs give points for length and commas to the elements around them, less for link text. The element
with the most points holds the article; elements beside it that score well belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carnet.llm.tables import read

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
#: Elements that are never part of a text.
UNWANTED = set(
    "head script style noscript template iframe object svg canvas button select option textarea nav footer aside "
    "dialog menu audio video map".split()
)
NO_PARAGRAPHS = set("a h1 h2 h3 h4 h5 h6".split())
#: Names in ``class``, ``id`` or ``role`` that mark other parts of a page, and those that mark reader comments.
SIDE_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar\w*|complementary|nav\w*|menu\w*|breadcrumbs?|masthead|"
    r"footer|contentinfo|site-?header|page-?header|header|notices?|alert|cookies?|consent|disclaimer|popup|modal|newsletter|subscribe|"
    r"signup|login|search|share|sharing|social|related|recommended|widget|toolbar|pagination|pager)(?:$|[\s_-])",
    re.I,
)
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|comment\w*|disqus\w*|replies|respond|discussion)(?:$|[\s_-])", re.I)
#: Within an article a class marks another part only if it has one of the first words and else only the second ones:
#: ``related-posts`` does, ``related-work`` and ``entry-header`` don't. An ``id`` there names a section, unless it is one of ``REMARK_IDS``.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion sidebar complementary nav navigation menu "
    "breadcrumb breadcrumbs footer notice notices alert cookie cookies consent disclaimer popup modal newsletter subscribe signup login "
    "search share sharing social related recommended widget toolbar pagination pager".split()
)
REMARK_WORDS = set("comment comments commentlist disqus replies respond".split())
FILLING_WORDS = set(
    "area articles bar block box button buttons container content form group icons items links list media more panel post posts "
    "reader section site slot stories text thread unit user wrap wrapper".split()
)
REMARK_IDS = re.compile(r"comments?|comment-?list|disqus_thread|respond|replies", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Elements whose start ends an open paragraph, and elements of which the next one ends the last.
ENDED_BY_NEXT = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
#: An element beside the best one belongs to the article from this share of its points on.
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "parts", "classes", "name", "hidden", "points", "framed")

    def __init__(self, tag: str, parent: Element | None, classes: str = "", name: str = "", hidden: bool = False) -> None:
        self.tag, self.parent, self.classes, self.name, self.hidden = tag, parent, classes, name, hidden
        #: whether it lies in an ``article`` or ``main`` element
        self.framed = bool(parent) and (parent.framed or parent.tag in ("article", "main"))
        self.parts: list[Element | str] = []
        self.points = 0.0

    def marked(self, words: set[str], anywhere: re.Pattern) -> bool:
        """Whether its class, role or, outside articles, its id marks it by one of ``words``."""
        if not self.framed:
            return bool(anywhere.search(f"{self.classes} {self.name}"))
        names = (set(re.split("[_-]+", name.lower())) for name in self.classes.split())
        return any(parts & words and parts <= words | FILLING_WORDS for parts in names)

    def elements(self) -> Iterator[Element]:
        """This element and all below it, in page order."""
        waiting = [self]
        while waiting:
            element = waiting.pop()
            yield element
            waiting += [part for part in reversed(element.parts) if isinstance(part, Element)]


class Page(HTMLParser):
    """The tree of a page. Missing end tags are supplied where a browser would."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        #: open elements by tag
        self.number = Counter(["html"])
        self.feed(html)
        self.close()

    def end(self, tag: str, within: set[str]) -> None:
        """Ends the innermost open ``tag`` unless one of ``within`` was opened inside it."""
        if not self.number[tag]:
            return
        element = self.open
        while element.parent and element.tag != tag and element.tag not in within:
            element = element.parent
        if element.tag == tag and element.parent:
            while self.open is not element.parent:
                self.number[self.open.tag] -= 1
                self.open = self.open.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self.end("p", {"table", "td", "article", "section", "div", "button"})
        for same in ({"dt", "dd"} if tag in ("dt", "dd") else {tag} if tag in ENDED_BY_NEXT else ()):
            self.end(same, ENDED_BY_NEXT[tag])
        found = dict(attrs)
        classes = " ".join(found.get(name) or "" for name in ("class", "role"))
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or bool(HIDDEN.search(found.get("style") or ""))
        element = Element(tag, self.open, classes, found.get("id") or "", hidden)
        self.open.parts.append(element)
        if tag not in VOID:
            self.open = element
            self.number[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends void elements only

    def handle_endtag(self, tag: str) -> None:
        self.end(tag, {"article", "table"} - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def paragraph_chars(order: list[Element]) -> dict[int, int]:
    """For each element, the characters of text in it, those in links and headings excepted."""
    chars: dict[int, int] = {}
    for element in reversed(order):
        own = sum(len(part.strip()) if isinstance(part, str) else chars[id(part)] for part in element.parts)
        chars[id(element)] = 0 if element.tag in NO_PARAGRAPHS else own
    return chars


def prune(root: Element) -> None:
    """Removes what is no article text.

    A marked element or form around an article stays, and so does one that holds most of the page's text, unless
    the page has an ``article`` or ``main`` element elsewhere.
    Reader comments may be longer than the article, so an element marked as such stays only if it also is an
    ``article``, has the main heading or leaves no text outside.
    """

    def remove(unwanted: Callable[[Element], bool]) -> None:
        gone = {id(element): element for element in order if element.parent and unwanted(element)}
        for parent in {id(element.parent): element.parent for element in gone.values()}.values():
            parent.parts[:] = [part for part in parent.parts if id(part) not in gone]

    def around(tags: set[str]) -> set[int]:
        holds = {id(e) for e in order if e.tag in tags}
        for element in reversed(order):
            if id(element) in holds and element.parent:
                holds.add(id(element.parent))
        return holds

    order = list(root.elements())
    remove(lambda e: e.hidden or e.tag in UNWANTED)

    order = list(root.elements())
    chars, headed = paragraph_chars(order), around({"h1"})
    total = chars[id(root)]

    def remarks(e: Element) -> bool:
        if e.tag == "main" or not (e.marked(REMARK_WORDS, REMARKS) or e.framed and REMARK_IDS.fullmatch(e.name)):
            return False
        whole = e.tag == "article" or id(e) in headed or chars[id(e)] == total
        return not (whole and 2 * chars[id(e)] > total)

    remove(remarks)

    order = list(root.elements())
    chars, holds = paragraph_chars(order), around({"article", "main"})
    total, framed = chars[id(root)], any(chars[id(e)] for e in order if e.tag in ("article", "main"))

    def side(e: Element) -> bool:
        if id(e) in holds:
            return False
        if e.tag == "header":
            return not e.framed
        if not (e.tag == "form" or e.marked(SIDE_WORDS, SIDE_PARTS)):
            return False
        return 2 * chars[id(e)] <= total or framed and not e.framed

    remove(side)


def above(element: Element) -> Iterator[Element]:
    while element.parent:
        element = element.parent
        yield element


def blocks(root: Element) -> Iterator[str]:
    """The texts between the edges of block elements, white space reduced to single spaces."""
    held: list[str] = []
    waiting: list[Element | str | None] = [root]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            held.append(part)
        elif part is None or part.tag not in INLINE:
            if text := " ".join("".join(held).split()):
                yield text
            held = []
        if isinstance(part, Element):
            waiting += [*([None] if part.tag not in INLINE else []), *reversed(part.parts)]


def text_of(element: Element) -> str:
    return " ".join(blocks(element))


def measures(order: list[Element]) -> dict[int, tuple[int, int, int]]:
    """For each element the characters, commas and characters in links of all text in it."""
    found: dict[int, tuple[int, int, int]] = {}
    for element in reversed(order):
        chars = commas = links = 0
        for part in element.parts:
            if isinstance(part, str):
                chars, commas = chars + len(part) - part.count(" ") + len(part.split()), commas + part.count(",")
            else:
                below = found[id(part)]
                chars, commas, links = chars + below[0], commas + below[1], links + below[2]
        found[id(element)] = chars, commas, chars if element.tag == "a" else links
    return found


def give_points(root: Element) -> list[Element]:
    """Lets paragraphs pass points to the two elements around them, and returns these."""
    order, scored = list(root.elements()), {}
    measured = measures(order)
    for element in order:
        if element.tag in ("p", "pre", "blockquote", "td", "li") or element.tag == "div" and any(isinstance(x, str) and x.strip() for x in element.parts):
            chars, commas, _ = measured[id(element)]
            points = 1 + commas + min(3, chars / 100) if chars >= 25 else 0.0
            for up, share in zip(above(element), (1, 0.5), strict=False):
                if points:
                    up.points += points * share
                    scored[id(up)] = up
    for element in scored.values():
        chars, _, links = measured[id(element)]
        element.points *= 1 - links / max(1, chars)
    return list(scored.values())


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by single spaces; empty if there is none.

    The element with the most points is taken together with those beside it that reach a fifth of its
    points. Null and empty pages give an empty text. If it lies in an ``article`` or ``main`` element, that one is taken whole. A page with
    paragraphs too short for points gives its ``article`` or ``main`` element, or else all that is left.
    """
    root = Page(html or "").root
    prune(root)
    scored = give_points(root)
    framed = [e for e in root.elements() if e.tag in ("article", "main")]
    if not scored:
        return text_of(framed[0] if framed else root)
    best = max(scored, key=lambda e: e.points)
    for element in (best, *above(best)):
        if element.tag in ("article", "main"):
            return text_of(element)
    if framed and best.parent is None:
        return text_of(max(framed, key=lambda e: e.points))
    beside = best.parent.parts if best.parent else [best]
    kept = [e for e in beside if isinstance(e, Element) and (e is best or e.points >= SIBLING_SHARE * best.points)]
    return " ".join(filter(None, map(text_of, kept)))


@F.pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, root, "pages").select("page_id", "url", main_texts(F.coalesce("html", F.lit(""))).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
