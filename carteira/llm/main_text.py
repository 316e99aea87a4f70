"""The main text of web pages, by paths that the pages of a host agree on.

Each page scores its containers, such as ``article`` or ``div.content``.  Per
host, Spark adds up the votes for the containers' generalised paths (tags and
classes, without numbers), and the pages are read again with the winning path.
A page laid out unlike its host's others falls back on its own best container.

Menus, comments and the like are known by their tags and classes.  Layouts put
such classes on wrappers of the whole page too, so what holds the page's article
or most of its text is never set aside.

Elements form a tree in which each knows only the one around it, and all sums over
them run once up or down the tree, so time and memory grow with the page alone.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import stage

#: Markup: comments, empty drawings, elements whose content is no text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*+\"|'[^']*+'|[^'\">]++)*+)/?>"
    r"|<[/!?a-z][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
WORDS = re.compile(r"[a-z]+")

#: Tags that don't interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags around text that isn't the page's own.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Words of a class, id or role that say the same.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary cookie cookies consent notice "
    "notices gdpr popup modal overlay newsletter subscribe signup share sharing social related recommended comment "
    "comments disqus replies reply respond widget pagination pager".split()
)
#: Classes that say what a layout has or lacks, such as "no-sidebar".
LAYOUT = re.compile(r"\b(?:has|no|with|without|hide|show)[-_][\w-]+")
#: Tags and words around texts by others, whose articles aren't the page's own.
OTHERS_TAGS = frozenset("nav aside footer menu dialog button".split())
OTHERS_WORDS = frozenset("comment comments disqus replies reply respond related recommended widget".split())
#: How much more a container's text counts if its tag or class names it as the content.
CONTENT_TAGS = {"article": 4.0, "main": 2.0}
CONTENT_WORDS = frozenset("article content entry main post story text body".split())
#: Tags of text whose id names its topic, such as "related-work", not its place in the layout.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr blockquote pre figure figcaption".split())
#: Tags that hold the whole page and are never set aside for their classes.
WHOLE = frozenset("html body main article".split())


class Element:
    """An element and the one around it, with the number of its path.

    ``size`` counts characters outside links and ``text`` all characters of blocks
    that count, both with what is inside.  ``inside`` counts elements named as content.
    """

    __slots__ = ("tag", "parent", "path", "aside", "others", "content", "size", "text", "inside", "around", "title")

    def __init__(self, parent: Element | None, tag: str, attributes: str, paths: Paths):
        self.tag, self.parent, self.size, self.text, self.inside, self.title = tag, parent, 0, 0, 0, False
        named: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            if (name := name.lower()) in ("class", "id", "role"):
                named.setdefault(name, "".join(values).lower())
        names = " ".join(named.values())
        self.path = paths.number(parent.path if parent else -1, ".".join([tag, *sorted({*WORDS.findall(names)})]))
        if tag in TEXT_TAGS:
            named.pop("id", None)
            names = " ".join(named.values())
        role = {*WORDS.findall(LAYOUT.sub(" ", names))} if names else ()
        self.aside = tag in ASIDE_TAGS or tag not in WHOLE and not ASIDE_WORDS.isdisjoint(role)
        self.others = bool(parent and parent.others) or tag in OTHERS_TAGS or (
            tag not in ("html", "body", "main") and not OTHERS_WORDS.isdisjoint(role)
        )
        self.content = not self.aside and not self.others and not CONTENT_WORDS.isdisjoint(role)
        self.around = parent.around + parent.content if parent else 0


class Paths:
    """Generalised paths as numbers: a step inside the path of the element around it."""

    def __init__(self):
        self.numbers: dict[tuple[int, str], int] = {}
        self.steps: list[tuple[int, str, int]] = []

    def number(self, outer: int, step: str) -> int:
        found = self.numbers.setdefault((outer, step), len(self.steps))
        if found == len(self.steps):
            self.steps.append((outer, step, self.steps[outer][2] + 1 if outer >= 0 else 0))
        return found

    def text(self, number: int) -> str:
        steps = []
        while number >= 0:
            number, step, _ = self.steps[number]
            steps.append(step)
        return ">".join(reversed(steps))

    def find(self, text: str) -> int | None:
        number = -1
        for step in text.split(">"):
            if (number := self.numbers.get((number, step))) is None:
                return None
        return number


class Page:
    """A page's blocks of text in order, without what stands aside from the content.

    If that leaves nothing, only tags tell what stands aside, not classes.
    """

    def __init__(self, page: str):
        self.paths = Paths()
        self.elements: list[Element] = []
        self.total = 0
        found = self._read(page)
        for e in reversed(self.elements):
            if e.parent:
                e.parent.size += e.size
                e.parent.inside += e.inside + e.content
        wrappers = self._wrappers() if any(e.aside for e in self.elements) else set()
        left = self._left(found, lambda e: e.aside and e not in wrappers)
        self.blocks = left or self._left(found, lambda e: e.aside and e not in wrappers and e.tag in ASIDE_TAGS)

    def _read(self, page: str) -> list[tuple[str, Element | None]]:
        """All blocks with the innermost element around each."""
        found: list[tuple[str, Element | None]] = []
        open_: list[Element] = []
        places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        text: list[str] = []
        at = plain = 0
        linked = False

        def end_block() -> None:
            nonlocal plain
            if line := " ".join(html.unescape("".join(text)).split()):
                found.append((line, open_[-1] if open_ else None))
                if open_:
                    open_[-1].size += plain
                self.total += plain
            text.clear()
            plain = 0

        def close(first: int) -> None:
            while len(open_) > first:
                places[open_.pop().tag].pop()

        for mark in MARKUP.finditer(page):
            if mark.start() > at:
                text.append(page[at : mark.start()])
                plain += 0 if linked else mark.start() - at
            at = mark.end()
            tag = (mark[3] or "").lower()
            if tag == "a":
                linked = not mark[2]
            if not tag or tag in INLINE:
                continue
            end_block()
            if mark[2]:
                if places[tag]:
                    close(places[tag][-1])
            elif tag not in VOID:
                if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_ and open_[-1].tag in (tag, "p"):
                    close(len(open_) - 1)
                element = Element(open_[-1] if open_ else None, tag, mark[4], self.paths)
                if tag in ("h1", "h2") and element.parent and element.parent.tag == "header":
                    element.parent.title = True
                places[tag].append(len(open_))
                open_.append(element)
                self.elements.append(element)
        text.append(page[at:])
        plain += len(page) - at
        end_block()
        return found

    def _wrappers(self) -> set[Element]:
        """Elements around the page's article or, if it names none, around most of its text.

        The header of an article that holds its title belongs to it too.
        """
        own = [e for e in self.elements if not e.others]
        titles = {e for e in own if e.title and e.parent and e.parent.tag in ("article", "main")}
        if core := [e for e in own if e.tag == "article"] or [e for e in own if e.tag == "main"]:
            found, e = titles, max(core, key=lambda e: e.size).parent
            while e:
                found.add(e)
                e = e.parent
            return found
        large = [e for e in self.elements if e.aside and 2 * e.size > self.total and e.tag not in OTHERS_TAGS]
        named = sum(e.content for e in self.elements)
        # what stands beside an element named as the content is no wrapper
        return {e for e in large if named == e.inside + e.around}

    def _left(self, found: list, is_aside) -> list[tuple[str, Element | None]]:
        """The blocks outside all elements that stand aside."""
        aside: set[Element] = set()
        for e in self.elements:
            if e.parent in aside or is_aside(e):
                aside.add(e)
        return [(line, e) for line, e in found if e not in aside]

    def best_path(self) -> int | None:
        """The path with the highest score; of a tie, the outermost.

        A path's score are the characters under it, more if it is named as content.
        """
        for line, e in self.blocks:
            if e:
                e.text += len(line)
        scores: dict[int, float] = defaultdict(float)
        for e in reversed(self.elements):
            if e.text:
                scores[e.path] += e.text
                if e.parent:
                    e.parent.text += e.text
                e.text = 0

        def rank(path: int) -> tuple[float, int]:
            _, step, depth = self.paths.steps[path]
            tag, *words = step.split(".")
            named = 1.5 if not CONTENT_WORDS.isdisjoint(words) else 1.0
            return scores[path] * CONTENT_TAGS.get(tag, 1.0) * named, -depth

        ranks = {path: rank(path) for path in scores}
        highest = max(ranks.values(), default=None)
        return max((p for p, r in ranks.items() if r == highest), key=self.paths.text, default=None)

    def under(self, path: int | None) -> list[str]:
        """The blocks under a path."""
        inside: set[Element] = set()
        for e in self.elements:
            if e.path == path or e.parent in inside:
                inside.add(e)
        return [line for line, e in self.blocks if e in inside]


def main_text(page: str, path: str | None) -> str:
    """The text under ``path``, or under the page's own best path if it has none there."""
    read = Page(page)
    found = read.under(read.paths.find(path)) if path else []
    if not found:
        best = read.best_path()
        found = [line for line, _ in read.blocks] if best is None else read.under(best)
    return "\n".join(found)


def page_vote(page: str) -> str | None:
    """The path that a page's own scores favour."""
    read = Page(page)
    best = read.best_path()
    return None if best is None else read.paths.text(best)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path with the most votes on each host of ``pages`` (host, html).

    A page's vote for its best path weighs one, whatever its length.  Votes are
    added up before and after one small shuffle.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [page_vote(page) for page in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": best})

    votes = pages.mapInPandas(vote, "host string, path string").dropna().groupBy("host", "path").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), F.length("path"), "path")
    return votes.withColumn("place", F.row_number().over(first)).filter("place = 1").select("host", "path")


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text"
) -> DataFrame:
    """``pages`` with a column of their main text, one line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded and
    white space inside a block becomes one space.  Null and empty pages have
    an empty text.  Pages without a host in their address count as one host.
    Repeated pages each vote and each get their text.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    page = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    winners = stage(host_paths(pages.select(host.alias("host"), page.alias("html"))), "host_paths")

    @F.pandas_udf("string")
    def text(html_: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html_, path, strict=True)], dtype="object")

    sides = winners.select(F.col("host").alias("__host"), F.col("path").alias("__path"))
    joined = pages.withColumn("__own_host", host).join(sides, F.col("__own_host") == F.col("__host"), "left")
    return joined.withColumn(out_col, text(page, F.col("__path"))).drop("__own_host", "__host", "__path")
