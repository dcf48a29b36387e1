"""HTML parsing. Spark's XPath functions need well-formed XML, so the standard library tokenizes each page."""

from __future__ import annotations

import html
from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Void elements never have content. An inline element's misplaced end tag does not close a block opened inside it.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset("a b em font i p small span strong u".split())


class Selector(NamedTuple):
    """Matches a ``tag`` element whose ``attribute`` equals ``value`` or, with ``among``, contains it as a word."""

    tag: str
    attribute: str
    value: str
    among: bool = False

    def matches(self, attributes: list[tuple[str, str | None]]) -> bool:
        attr_value = (
            next((value for name, value in attributes if name == self.attribute), None)
            or ""
        )
        return (
            self.value in attr_value.split() if self.among else self.value == attr_value
        )


def select_elements(page: Column, selectors: Mapping[str, Selector]) -> Column:
    """Parse each page once and return, per named selector, the first matching element as ``(text, links)``.

    ``links`` holds the text of each link inside the element. A selector with no match returns null. Markup in
    comments and scripts never matches, and a malformed or truncated page returns whatever could be parsed.
    """
    element_type = pa.struct([("text", pa.string()), ("links", pa.list_(pa.string()))])
    result_type = pa.struct([(name, element_type) for name in selectors])

    @F.arrow_udf(from_arrow_type(result_type))
    def select(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_ElementFinder(selectors).read(source.as_py() or "") for source in pages],
            result_type,
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into every filter and parse each page again.
    return select.asNondeterministic()(F.make_valid_utf8(page))


def unescape_all(labels: Column) -> Column:
    """Decode one level of HTML entities in each array element."""

    def unescape(label: str | None) -> str | None:
        try:
            return label and html.unescape(label)
        except ValueError:
            return label

    @F.arrow_udf("array<string>")
    def unescape_lists(lists: pa.Array) -> pa.Array:
        return pa.array(
            [values and list(map(unescape, values)) for values in lists.to_pylist()],
            lists.type,
        )

    escaped = F.when(F.exists(labels, lambda label: label.contains("&")), labels)
    return F.coalesce(unescape_lists(escaped), labels)


class _Element:
    def __init__(self, depth: int):
        self.depth = depth
        self.text: list[str] = []
        self.links: list[list[str]] = []


class _ElementFinder(HTMLParser):
    """Collects the text of the selected elements in one pass, without building a tree."""

    def __init__(self, selectors: Mapping[str, Selector]):
        super().__init__()
        self.selectors = selectors
        self.found: dict[str, _Element] = {}
        self.reading: list[_Element] = []
        self.link: _Element | None = None
        self.stack: list[str] = []
        self.open_tags: Counter[str] = Counter()

    def read(self, source: str) -> dict:
        with suppress(AssertionError, ValueError):
            # HTML has no marked sections; rewrite them so the tokenizer skips them as browsers do.
            self.feed(source.replace("<![", "<! ["))
            # Do not flush a truncated trailing tag or comment as text.
            if not self.rawdata.startswith("<"):
                self.close()
        return {
            name: {
                "text": "".join(element.text),
                "links": ["".join(link) for link in element.links],
            }
            for name, element in self.found.items()
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            return
        self.stack.append(tag)
        self.open_tags[tag] += 1
        if tag == "a":
            self.link = _Element(len(self.stack))
            for element in self.reading:
                element.links.append(self.link.text)
        for name, selector in self.selectors.items():
            if (
                tag == selector.tag
                and name not in self.found
                and selector.matches(attrs)
            ):
                self.found[name] = _Element(len(self.stack))
                self.reading.append(self.found[name])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        closed_tag = None
        while (
            self.open_tags[tag]
            and closed_tag != tag
            and not (tag in _INLINE_TAGS and self.stack[-1] == "div")
        ):
            closed_tag = self.stack.pop()
            self.open_tags[closed_tag] -= 1
        while self.reading and self.reading[-1].depth > len(self.stack):
            self.reading.pop()
        if self.link and self.link.depth > len(self.stack):
            self.link = None

    def handle_data(self, data: str) -> None:
        if self.reading and self.stack[-1] not in ("script", "style"):
            for element in self.reading:
                element.text.append(data)
            if self.link:
                self.link.text.append(data)
