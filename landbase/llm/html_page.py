"""Parse a web page into text fragments and the hashed element subtrees that span them.

Only nesting and text are needed, so parsing is lenient: unclosed elements are closed with their
parent, unmatched end tags are ignored, and malformed input never raises an error.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | {"p"}
_BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup li main menu nav ol pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th", "tr")) | dict.fromkeys(
    TEXT_BLOCK_TAGS, _BLOCK_TAGS
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)

# Keywords in a class, id or role that indicate boilerplate, and neutral words that are ignored when matching.
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sharing sidebar social sponsor sponsored subscribe""".split()
)
_NEUTRAL_WORDS = frozenset(
    "area bar block bottom box buttons left links list reader right section site slot thread top user widget".split()
)


class Element:
    """An HTML element spanning ``pieces[first:last]`` of its page. Only block elements with text have a digest.

    ``mentions_furniture`` is set if a class, id or role name contains a boilerplate keyword, and
    ``has_furniture_name`` if one of those names consists only of such keywords, ignoring neutral words.
    """

    last = digest = None
    is_hidden = is_comments = has_title = has_heading_or_article = False
    mentions_furniture = has_furniture_name = has_furniture_class = False
    n_chars = n_own_chars = n_link_chars = n_links = 0

    def __init__(self, tag: str, first: int, block: Element | None) -> None:
        self.tag, self.role, self.first = tag, tag, first
        self.block = block
        self.content = [tag]
        self.is_header = tag == "header"

    @classmethod
    def spanning(cls, first: Element, last: Element) -> Element:
        """Create a synthetic element covering the range from ``first`` through ``last``."""
        span = cls("", first.first, first.block)
        span.last = last.last
        return span


@dataclass(frozen=True)
class Page:
    """A parsed web page.

    ``pieces`` holds the text fragments, with None at block boundaries. ``elements`` holds the elements
    that contain text, in post-order (children before parents).
    """

    pieces: list[str | None]
    elements: list[Element]
    has_empty_article: bool

    @classmethod
    def of(cls, markup: str) -> Page:
        """Parse HTML markup into a page."""
        parser = _PageParser()
        parts = _MARKUP_PATTERN.split(markup.removeprefix("﻿"))
        parser.add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in _BREAK_TAGS:
                    parser.pieces.append(None)
                elif is_end_tag:
                    parser.end(tag)
                else:
                    parser.start(tag, attributes)
            if text:
                parser.add_text(text)
        parser.close_through(parser.open[1])
        return cls(parser.pieces, parser.closed, parser.has_empty_article)

    def digests(self) -> set[int]:
        """Return the distinct subtree hashes. They include tags and text, but not attributes."""
        return {element.digest for element in self.elements} - {None}

    def covered(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of the given elements span each entry of ``pieces``."""
        deltas = [0] * (len(self.pieces) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.last] -= 1
        return list(accumulate(deltas[:-1]))

    def text(self, include: Iterable[Element], exclude: Iterable[Element] = ()) -> str:
        """Extract the text inside ``include`` but outside ``exclude``, one line per block, with whitespace collapsed."""
        blocks = [[]]
        for fragment, included, excluded in zip(
            self.pieces, self.covered(include), self.covered(exclude), strict=True
        ):
            if fragment is None:
                if blocks[-1]:
                    blocks.append([])
            elif included and not excluded:
                blocks[-1].append(fragment)
        return "\n".join(
            filter(None, (_collapse_whitespace("".join(block)) for block in blocks))
        )


def stable_hash(text: str) -> int:
    """Return a 64-bit hash that is deterministic across machines."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _collapse_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


class _PageParser:
    """Streaming parser with a stack of open elements. The root is a sentinel that only accumulates totals."""

    def __init__(self) -> None:
        self.pieces: list[str | None] = []
        self.closed: list[Element] = []
        self.has_empty_article = False
        self.block = Element("", 0, None)
        self.open = [self.block]
        self.open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._push("body", is_block=True)

    def add_text(self, markup: str) -> None:
        text = html.unescape(markup)
        self.pieces.append(text)
        if normalized := _collapse_whitespace(text):
            self.block.content.append(normalized)
            self.block.n_own_chars += len(normalized)
            self.open[-1].n_chars += len(normalized)

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and tag in _IMPLIED_END_TAGS.get(self.block.tag, ()):
            self.close_through(self.block)
        element = self._push(tag, is_block)
        if attributes:
            self._read_attributes(element, attributes)
            if not is_block and attributes[-1] == "/" and tag != "a":
                self.close_through(element)

    def end(self, tag: str) -> None:
        if candidates := self.open_by_tag.get(tag):
            if (
                tag in _BLOCK_TAGS
                or tag in BOILERPLATE_TAGS
                or tag == "a"
                or candidates[-1].block is self.block
            ):
                self.close_through(candidates[-1])

    def close_through(self, outermost: Element) -> None:
        while outermost.last is None:
            element = self.open.pop()
            self.open_by_tag[element.tag].pop()
            if element is self.block:
                self._close_block(element)
            element.last = len(self.pieces)
            if element.n_chars:
                parent = self.open[-1]
                is_link = element.tag == "a"
                parent.n_chars += element.n_chars
                parent.n_links += 1 if is_link else element.n_links
                parent.n_link_chars += (
                    element.n_chars if is_link else element.n_link_chars
                )
                parent.has_title |= element.has_title or element.role in ("h1", "main")
                element.has_heading_or_article |= (
                    element.tag in HEADING_TAGS or element.role in ("article", "main")
                )
                parent.has_heading_or_article |= element.has_heading_or_article
                self.closed.append(element)
            elif element.role == "article":
                self.has_empty_article = True

    def _push(self, tag: str, is_block: bool) -> Element:
        element = Element(tag, len(self.pieces), self.block)
        self.open.append(element)
        self.open_by_tag[tag].append(element)
        if is_block:
            self.block = element
            self.pieces.append(None)
        return element

    def _close_block(self, element: Element) -> None:
        self.block = element.block
        self.pieces.append(None)
        if element.n_chars:
            element.digest = stable_hash("\0".join(element.content))
            self.block.content.append(str(element.digest))

    def _read_attributes(self, element: Element, attributes: str) -> None:
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                element.is_hidden = True
            elif name == "role" and value in ("main", "article"):
                element.role = value
            elif name in ("class", "id", "role") and not (
                self.open_by_tag["pre"] or self.open_by_tag["code"]
            ):
                for token in value.split():
                    words = {
                        word.lower() for word in _NAME_PART_PATTERN.findall(token)
                    } - _NEUTRAL_WORDS
                    element.is_header |= "header" in words
                    element.mentions_furniture |= not words.isdisjoint(
                        _BOILERPLATE_WORDS
                    )
                    if words and words <= _BOILERPLATE_WORDS:
                        element.has_furniture_name = True
                        element.has_furniture_class |= name != "id"
                        element.is_comments |= words <= _COMMENT_WORDS
