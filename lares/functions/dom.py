"""Single-pass HTML reading of fetched pages, run inside Spark tasks.

Every selector the extraction needs is tested in one parse per page, and only
the elements that they select are built into light trees. One pattern reads
markup that is written the ordinary way, which takes less than half the time of
the standard library's ``html.parser``; from the first other markup on, that
parser reads the rest of the page, with the same outcome. Tree building follows
the crawler's parser: void elements never hold children, an end tag closes the
nearest open element of its name (and everything opened inside it), and an end
tag with no open element is ignored; unclosed ``p`` or ``li`` simply stay open.
Script and style bodies are never text, and entities are decoded.

A class selector such as ``'grade-carac'`` or ``'pg-link pg-total'`` must equal
the whole class attribute, tokens in the same order.

This module is plain Python; :mod:`lares.operators.pages` runs it through
``mapInPandas`` so each task reads a batch of pages at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
RAW_TEXT = frozenset(("script", "style"))

# An attribute's name and its value, in quotes or as a bare word.
NAME, VALUE = r"""[^\s"'<>/=]+""", r"""(?:"[^"]*"|'[^']*'|[^\s"'<>/=`]++(?!/))"""
ATTRIBUTE = re.compile(f"({NAME})(?:=({VALUE}))?")
# Ordinary markup: an end tag, a start tag (name, attributes, slash), a comment or a document type.
MARKUP = re.compile(
    r"<(?:/([a-zA-Z][a-zA-Z0-9:-]*)>"
    rf"|([a-zA-Z][a-zA-Z0-9:-]*)((?:[ \t\r\n]+{NAME}(?:={VALUE})?)*+)[ \t\r\n]*(/?)>"
    r"|(!--)(?!-?>)(?:[^-]|-(?!-))*+-->|!(?:doctype|DOCTYPE)[^>]*>)"
)
RAW_END = {tag: re.compile(rf"</\s*{tag}\s*>", re.IGNORECASE) for tag in RAW_TEXT}

# An svg whose class holds this token followed by another marks an absent feature.
ABSENT_MARK = re.compile(r"mk41 [^\W_]+", re.IGNORECASE)


class Node:
    """An element. It doesn't know its parent, so that a page's tree is freed as soon as nobody holds it."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class Text(str):
    """A text node; ``raw`` marks script and style bodies, which are never text."""

    raw = False


class RawText(Text):
    raw = True


def read_attributes(attributes: str) -> list[tuple[str, str]]:
    """Names and values of ordinary attributes; one without a value has the empty string."""
    found = ATTRIBUTE.findall(attributes)
    return [(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value)) for name, value in found]


class _TreeBuilder(HTMLParser):
    """Builds the tree below ``root``, or without one only the wanted elements with all they hold.

    ``found`` has the elements of each wanted (tag, class), in page order. Of
    other elements only the tag is kept while they are open.
    """

    def __init__(self, root: Node | None = None, wanted: Iterable[tuple[str, str]] = ()):
        super().__init__(convert_charrefs=True)
        self.found: dict[tuple[str, str], list[Node]] = {key: [] for key in wanted}
        # Tag and node of each open element; the node is None outside of wanted elements.
        self.stack: list[tuple[str, Node | None]] = [("#document", root)]
        self.chunks: list[str] = []

    def end_text(self):
        """Close the current run of text, which the parser may hand over in several chunks."""
        if self.chunks:
            tag, parent = self.stack[-1]
            cls = RawText if tag in RAW_TEXT else Text
            parent.children.append(cls("".join(self.chunks)))
            self.chunks = []

    def add_element(self, tag, attrs) -> Node | None:
        self.end_text()
        parent = self.stack[-1][1]
        if parent is None and not attrs:
            return None
        # A bare attribute such as <a href> has the empty string as its value.
        values = {k: "" if v is None else v for k, v in attrs}
        found = self.found.get((tag, values.get("class")))
        if parent is None and found is None:
            return None
        node = Node(tag, values)
        if parent is not None:
            parent.children.append(node)
        if found is not None:
            found.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self.add_element(tag, attrs)
        if tag not in VOID:
            self.stack.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        self.add_element(tag, attrs)

    def handle_endtag(self, tag):
        self.end_text()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1][1] is not None:
            self.chunks.append(data)

    def handle_comment(self, data):
        self.end_text()

    def read(self, html: str):
        """Read a page: its ordinary markup here, all from the first other markup on by the standard library's parser."""
        at = 0
        while (start := html.find("<", at)) >= 0 and (markup := MARKUP.match(html, start)):
            end, tag, attributes, slash, comment = markup.groups()
            tag = tag and tag.lower()
            raw_end = None
            if tag in RAW_TEXT and not slash:
                raw_end = RAW_END[tag].search(html, markup.end())
                if raw_end is None or raw_end[0] != f"</{tag}>":
                    break
            if at < start and self.stack[-1][1] is not None:
                self.chunks.append(unescape(html[at:start]))
            at = markup.end()
            if end:
                self.handle_endtag(end.lower())
            elif comment:
                self.handle_comment(comment)
            elif slash:
                self.handle_startendtag(tag, read_attributes(attributes))
            elif tag:
                self.handle_starttag(tag, read_attributes(attributes) if attributes else [])
            if raw_end:
                if at < raw_end.start():
                    self.handle_data(html[at : raw_end.start()])
                self.handle_endtag(tag)
                at = raw_end.end()
        self.feed(html[at:])
        self.close()
        self.end_text()


def parse(html: str) -> Node:
    """The tree of the whole page."""
    root = Node("#document", {})
    _TreeBuilder(root).read(html)
    return root


def find_elements(html: str, wanted: Iterable[tuple[str, str]]) -> dict[tuple[str, str], list[Node]]:
    """The elements of each wanted (tag, class) in page order, each with all it holds."""
    builder = _TreeBuilder(wanted=wanted)
    builder.read(html)
    return builder.found


def iter_elements(node: Node):
    """Elements below ``node`` in document order."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Node):
            yield child
            stack.extend(reversed(child.children))


def text_of(node) -> str:
    """All descendant text joined with no separator, script and style excluded."""
    if isinstance(node, Text):
        return "" if node.raw else str(node)
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Node):
            stack.extend(reversed(child.children))
        elif not child.raw:
            parts.append(child)
    return "".join(parts)


def first_text(elements: list[Node]) -> str | None:
    return text_of(elements[0]) if elements else None


def is_absent(child) -> bool:
    """True when a feature cell holds an svg whose class carries the absent mark."""
    if not isinstance(child, Node):
        return False
    for el in iter_elements(child):
        if el.tag == "svg" and ABSENT_MARK.search(el.attrs.get("class") or ""):
            return True
    return False


def detail_fields(
    html: str | None,
    header_class: str,
    price_classes: list[str],
    grid_class: str,
) -> dict:
    """Everything a detail page gives the landing record, from one parse.

    Returns the address header text, the text of the first ``p`` of each price
    class (in the order given), whether a feature grid exists, and its cells as
    ``{'text', 'absent'}`` in page order.
    """
    if html is None:
        return {"header": None, "prices": [None] * len(price_classes), "has_grid": None, "cells": None}
    header, grid, *prices = ("div", header_class), ("div", grid_class), *[("p", cls) for cls in price_classes]
    found = find_elements(html, (header, grid, *prices))
    cells = None
    if found[grid]:
        cells = [
            {"text": text_of(child), "absent": is_absent(child)}
            for child in found[grid][0].children
            if isinstance(child, Node) or not child.raw
        ]
    return {
        "header": first_text(found[header]),
        "prices": [first_text(found[price]) for price in prices],
        "has_grid": cells is not None,
        "cells": cells,
    }


def search_fields(html: str | None, card_class: str, pager_class: str) -> dict:
    """Card links (href or None, in page order) and the pager's total text of a result page."""
    if html is None:
        return {"hrefs": None, "pager": None}
    card, pager = ("a", card_class), ("a", pager_class)
    found = find_elements(html, (card, pager))
    return {"hrefs": [a.attrs.get("href") for a in found[card]], "pager": first_text(found[pager])}
