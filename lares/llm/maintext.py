"""Extracting the main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where links hold
much of its text. The element whose children's densities add up to the most
leads to the article; the least density on its path to the body is the threshold
that other parts must reach to belong to it. Elements that say by their tag, role
or class that they are menus, adverts, comments and the like are left out before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame

# Comments, tags (slash, name, attributes), tags with a stray quote, other markup; the last two may end with the page.
MARKUP = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[a-zA-Z/!?][^>]*>?)""", re.S
)
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

# Elements that never belong to an article, and words that start or end the names of such elements.
ASIDE = frozenset(
    "head script style title textarea iframe noembed noframes xmp noscript template svg canvas audio video object nav "
    "menu aside footer form button select dialog".split()
)
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising anzeige werbung publicidad sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login sidebar "
    "aside complementary menu menus nav navbar navigation breadcrumb breadcrumbs pager pagination toolbar footer "
    "contentinfo comment comments commentlist kommentare commentaires comentarios disqus respond replies related "
    "recommended share sharing social search form dialog".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))

# "has-sidebar" or "comments-open" describe a page, "entry-header" holds an article's title.
STATE_WORDS = frozenset("has no not with without is open closed".split())
ARTICLE_WORDS = frozenset("article post entry content story".split())

# An element that starts inside one of the first group ends it, unless one of the second lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
SCOPE = frozenset("table td th caption object template button".split())


def named_aside(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role tells that an element isn't part of an article."""
    for values in NAMES.findall(attributes):
        for name in "".join(values).split():
            words = [word.lower() for word in NAME_WORDS.findall(name)]
            if not words or not STATE_WORDS.isdisjoint(words):
                continue
            ends = {words[0], words[-1]}
            if ends & ASIDE_WORDS or (ends & HEADER_WORDS and not in_article and ARTICLE_WORDS.isdisjoint(words)):
                return True
    return False


class Page:
    """Elements of a page in page order, without those left out, and its blocks of text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.chars, self.link_chars = ["body"], [-1], [0], [0]
        self.blocks: list[tuple[int, str]] = []  # element, text
        self.all_chars = self.all_link_chars = 0  # of the elements left out, too
        self._open = [("body", 0, False, False)]  # tag, element or -1 if left out, inside a link, inside an article
        self._pieces: list[str] = []
        at = 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            slash, name, attributes = found.groups()
            if name is None:
                stray = TAG_NAME.match(found.group()) if found.group().endswith(">") else None
                if not stray:
                    continue
                slash, name, attributes = *stray.groups(), ""
            name = name.lower()
            if slash:
                self._end(name)
            else:
                self._start(name, attributes)
                if name in RAW:
                    close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self._text(html[at:])
        self._flush()

    def _text(self, text: str) -> None:
        _, element, linked, _ = self._open[-1]
        size = len(text) if not text.isspace() else 0
        self.all_chars += size
        self.all_link_chars += size * linked
        if element >= 0:
            self._pieces.append(unescape(text) if "&" in text else text)
            self.chars[element] += size
            self.link_chars[element] += size * linked

    def _flush(self) -> None:
        """End the current block of text."""
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append((next(element for _, element, *_ in reversed(self._open) if element >= 0), text))
        self._pieces = []

    def _start(self, name: str, attributes: str) -> None:
        if name == "body" or name == "html":
            return
        if name not in INLINE:
            self._flush()
            self._close({"p"}, SCOPE)
            if name in ENDS:
                self._close(*ENDS[name])
        elif name == "br":
            self._pieces.append(" ")
        if name in VOID:
            return
        _, parent, linked, in_article = self._open[-1]
        out = (
            parent < 0
            or name in ASIDE
            or (name == "header" and not in_article)
            or (bool(attributes) and name != "main" and named_aside(attributes, in_article))
        )
        if out:
            element = -1
        else:
            element = len(self.tags)
            self.tags.append(name)
            self.parents.append(parent)
            self.chars.append(0)
            self.link_chars.append(0)
        self._open.append((name, element, linked or name == "a", in_article or name in ("article", "main")))

    def _end(self, name: str) -> None:
        if name in INLINE:
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k][0] == name:
                    del self._open[k:]
                    return
                if self._open[k][0] not in INLINE:
                    return
        else:
            self._flush()
            self._close({name}, SCOPE if name not in SCOPE and name not in ("tr", "tbody", "thead", "tfoot") else {"table"} - {name})

    def _close(self, names: set[str], within: set[str] | frozenset[str]) -> None:
        """End the innermost open element of these names, and all inside it, if none of ``within`` lies between."""
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] in names:
                del self._open[k:]
                return
            if self._open[k][0] in within:
                return

    def densities(self) -> list[float]:
        """Link-adjusted characters per tag of every element."""
        n = len(self.tags)
        chars, link_chars = self.chars[:], self.link_chars[:]
        tags, links = [1] * n, [int(tag == "a") for tag in self.tags]
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            tags[up] += tags[k]
            links[up] += links[k]
        usual = self.all_link_chars / max(self.all_chars, 1)
        found = []
        for c, lc, t, lt in zip(chars, link_chars, tags, links):
            if not c:
                found.append(0.0)
                continue
            # The base of the logarithm is at least e, so that texts on a page with hardly any link differ by length alone.
            base = max(log(log(c / max(c - lc, 1) * lc + usual * c + e)), 1.0)
            found.append(c / t * log(c / max(lc, 1) * t / max(lt, 1)) / base)
        return found

    def _above(self, element: int) -> list[int]:
        """The element and those around it, up to the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def article(self) -> tuple[int, int]:
        """First element of the article and the first one after it."""
        density, n = self.densities(), len(self.tags)
        sums, sizes, texts = [0.0] * n, [1] * n, self.chars[:]
        for k in range(n - 1, 0, -1):
            sums[self.parents[k]] += density[k]
            sizes[self.parents[k]] += sizes[k]
            texts[self.parents[k]] += texts[k]
        best = max(range(n), key=sums.__getitem__)
        path = self._above(best)
        marked = [k for k in path if self.tags[k] == "article"]
        inside = [k for k in range(best, best + sizes[best]) if self.tags[k] == "article" and 2 * texts[k] > texts[best]]
        if marked or inside:
            root = marked[-1] if marked else inside[0]
        else:
            least = min(density[k] for k in path)
            root = best
            for k in range(n):  # widen the choice to all elements that are as dense
                if density[k] >= least and density[k] > 0 and not root <= k < root + sizes[root] and k not in path:
                    around = set(self._above(k))
                    root = next(up for up in self._above(root) if up in around)
        return root, root + sizes[root]

    def main_text(self) -> str:
        first, end = self.article()
        return "\n".join(text for element, text in self.blocks if first <= element < end)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, with single spaces; empty for null, empty or textless pages."""
    return Page(html).main_text() if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (page_id, url, html).

    Whole pages are read, one by one, inside tasks; no row is dropped, so
    repeated pages stay repeated. A line break within a block counts as white
    space. Other columns are ignored.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html) for html in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    kinds = dict(pages.select("page_id", "url").dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)
