"""Main text extraction for a single page, based on how often each DOM subtree recurs on its host.

The article is the one declared in the markup, or else the block with the most non-recurring body text.
Outside the article, any recurring subtree is treated as site template. Inside it, the threshold is much higher,
since articles quote each other. Markup heuristics cover only what frequencies cannot detect: user comments, one-off
adverts and hosts with few pages. They never remove the article or its ancestors, and inside the article a class name
counts only if it clearly indicates boilerplate: ``cookie-notice``, but not ``market-share``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from enum import IntEnum
from itertools import accumulate

from landbase.llm.html_page import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
)

_BODY_TEXT_TAGS = TEXT_BLOCK_TAGS | {"section"}

# Links and recurring text are down-weighted rather than ignored, since the article itself may have duplicates.
_SUSPECTED_BOILERPLATE_WEIGHT = 0.25


class SubtreeFrequency(IntEnum):
    """How often a subtree recurs across the pages of its host."""

    OWN = 0
    RECURRING = 1
    WIDESPREAD = 2
    SITE_WIDE = 3


def extract_page_text(page: Page, frequencies: Mapping[int, int]) -> tuple[str, int]:
    """Return a page's main text and the number of characters removed as site template.

    ``frequencies`` maps subtree hashes to ``SubtreeFrequency`` levels.
    """
    if not page.elements:
        return "", 0
    in_boilerplate = page.covered(
        element for element in page.elements if _is_boilerplate(element)
    )
    candidates = [
        element for element in page.elements if not in_boilerplate[element.first]
    ]
    declared_articles = _find_declared_articles(page, candidates)
    if page.has_empty_article and not declared_articles:
        candidates = [
            element for element in candidates if not frequencies.get(element.digest)
        ]
    articles = declared_articles or _find_densest_block(page, candidates, frequencies)

    start_counts = Counter(article.first for article in articles)
    cumulative_starts = [
        0,
        *accumulate(start_counts[position] for position in range(len(page.pieces))),
    ]
    article_containers = {
        e
        for e in page.elements
        if cumulative_starts[e.last] > cumulative_starts[e.first]
    }
    content_roots = declared_articles or [
        element for element in article_containers if element.role == "main"
    ]
    in_article = page.covered(articles)
    in_content_root = page.covered(content_roots)
    has_many_versions = (
        bool(declared_articles)
        and frequencies.get(_get_lead_hash(page, declared_articles[0]), 0)
        >= SubtreeFrequency.WIDESPREAD
    )

    def is_template(element: Element) -> bool:
        frequency = frequencies.get(element.digest, SubtreeFrequency.OWN)
        if not in_article[element.first]:
            return frequency >= SubtreeFrequency.RECURRING
        threshold = (
            SubtreeFrequency.SITE_WIDE
            if declared_articles and element.tag in TEXT_BLOCK_TAGS
            else SubtreeFrequency.WIDESPREAD
        )
        return frequency >= threshold and not has_many_versions

    def has_boilerplate_markup(element: Element) -> bool:
        if (
            element.tag in BOILERPLATE_TAGS
            or element.tag == "form"
            or element.is_hidden
        ):
            return True
        if element.is_header and not in_content_root[element.first]:
            return True
        if in_article[element.first]:
            is_non_heading_block = (
                element.digest is not None and element.tag not in HEADING_TAGS
            )
            return is_non_heading_block and (
                element.is_comments or element.has_furniture_class
            )
        return element.mentions_furniture or _is_link_list(element)

    removable_elements = [
        element for element in page.elements if element not in article_containers
    ]
    template_elements = (
        list(filter(is_template, removable_elements)) if frequencies else []
    )
    removed_elements = [
        *template_elements,
        *filter(has_boilerplate_markup, removable_elements),
    ]
    return page.text(content_roots or page.elements[-1:], removed_elements), (
        len(page.text(template_elements)) if template_elements else 0
    )


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS or element.is_hidden:
        return True
    if element.is_comments:
        return not element.has_title
    return (
        element.has_furniture_name or element.tag == "form"
    ) and not element.has_heading_or_article


def _is_link_list(element: Element) -> bool:
    is_mostly_links = (
        element.n_links > 1 and element.n_link_chars >= 0.8 * element.n_chars
    )
    return (
        is_mostly_links
        and element.digest is not None
        and element.tag not in TEXT_BLOCK_TAGS
        and not element.has_title
    )


def _find_declared_articles(page: Page, candidates: list[Element]) -> list[Element]:
    """Return the articles that contain the page title, or else all but the teasers inside boilerplate containers."""
    articles = [element for element in candidates if element.role == "article"]
    if titled_articles := [article for article in articles if article.has_title]:
        return titled_articles
    in_boilerplate = (
        page.covered(element for element in candidates if element.has_furniture_name)
        if articles
        else []
    )
    return [article for article in articles if not in_boilerplate[article.first]]


def _find_densest_block(
    page: Page, candidates: list[Element], frequencies: Mapping[int, int]
) -> list[Element]:
    """Find the block that directly contains the most body text, preferring the first on a tie.

    Returns a one-element list, or an empty list if all its text is site template.
    """
    in_template = page.covered(
        e
        for e in candidates
        if frequencies.get(e.digest, 0) >= SubtreeFrequency.WIDESPREAD
    )
    blocks = [element for element in candidates if element.digest is not None]
    if any(block.n_own_chars and block.digest not in frequencies for block in blocks):
        blocks = [block for block in blocks if not in_template[block.first]]
    scores, paragraphs = Counter(), []
    for block in blocks:
        is_suspected_boilerplate = (
            block.digest in frequencies or block.n_link_chars == block.n_chars
        )
        scores[block] += block.n_own_chars * (
            _SUSPECTED_BOILERPLATE_WEIGHT if is_suspected_boilerplate else 1
        )
        if block.tag in _BODY_TEXT_TAGS:
            scores[block.block] += scores.pop(block)
            paragraphs.append(block)
    densest = max(
        scores, key=lambda element: (scores[element], -element.first), default=None
    )
    if not scores[densest] or in_template[densest.first]:
        return []
    child_paragraphs = [
        block
        for block in paragraphs
        if block.block is densest and not in_template[block.first]
    ]
    if densest is page.elements[-1] and child_paragraphs:
        # The body also contains the rest of the page, so return only the span of its direct paragraphs.
        return [Element.spanning(child_paragraphs[0], child_paragraphs[-1])]
    return [densest]


def _get_lead_hash(page: Page, article: Element) -> int | None:
    """Return the hash of an article's first heading, falling back to its first block."""
    blocks = [
        e
        for e in page.elements
        if e.digest is not None and article.first <= e.first < article.last
    ]
    return min(
        blocks, key=lambda element: element.tag not in HEADING_TAGS, default=article
    ).digest
