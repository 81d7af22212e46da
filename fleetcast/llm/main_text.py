"""Extract the article from a web page by scoring the elements of its DOM tree.

Each paragraph is scored by length and comma count, and its points propagate to its ancestors. An element's score is
discounted by its link density. The best container is kept, along with any siblings that score nearly as well or look
like prose. Pages are independent, so this is a single map-only step.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.furniture import (
    CONTENT_WORDS,
    MIN_PROSE_CHARS,
    detect_boilerplate,
    is_landmark,
    extract_class_id_words,
)
from fleetcast.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page, parse

# Wrapper tags that are part of an article's flow and do not count as an ancestor level when propagating points.
FLOW_TAGS = frozenset(
    "blockquote dl figure header hgroup ol table tbody tfoot thead tr ul".split()
)

# Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"

# Fraction of a paragraph's points given to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

MIN_PARAGRAPH_CHARS = 25
# Score bonus for an article element that has a headline and additional text.
ARTICLE_POINTS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_POINTS = 10
LINK_LIST_DENSITY = 0.5


@dataclass(slots=True)
class _ElementStats:
    """Statistics for an element's subtree. ``own_points`` counts its own paragraphs, or those of the child it wraps."""

    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    has_headline: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


def _is_paragraph(element: Element) -> bool:
    return element.tag in PARAGRAPH_TAGS or (
        element.tag == "div" and not element.names and element.blocks == 1
    )


def _score_paragraph(text: str) -> float:
    if len(text) < MIN_PARAGRAPH_CHARS:
        return len(text) / 100
    return 1 + sum(map(text.count, COMMAS)) + len(text) / 100


def _compute_element_stats(
    page: Page, is_boilerplate: list[bool]
) -> list[_ElementStats]:
    all_stats = [_ElementStats() for _ in page.elements]
    for block in page.blocks:
        if is_boilerplate[block.holder]:
            continue
        all_stats[block.owner].chars += len(block.text)
        all_stats[block.owner].link_chars += block.link_chars
        points = _score_paragraph(block.text) * (1 - block.link_chars / len(block.text))
        owner = page.elements[block.owner]
        index = owner.parent if _is_paragraph(owner) else block.owner
        level = 0
        for _ in range(2 * len(ANCESTOR_WEIGHTS)):
            if index < 0 or level == len(ANCESTOR_WEIGHTS):
                break
            if page.elements[index].tag not in FLOW_TAGS:
                all_stats[index].points += points * ANCESTOR_WEIGHTS[level]
                all_stats[index].own_points += points * (level == 0)
                all_stats[index].has_headline |= level == 0 and owner.tag == "h1"
                level += 1
            index = page.elements[index].parent
    for index in range(len(all_stats) - 1, 0, -1):
        parent_stats = all_stats[page.elements[index].parent]
        parent_stats.chars += all_stats[index].chars
        parent_stats.link_chars += all_stats[index].link_chars
    for index in range(len(all_stats) - 1, 0, -1):
        parent_stats = all_stats[page.elements[index].parent]
        parent_stats.own_points += all_stats[index].own_points * (
            parent_stats.chars == all_stats[index].chars
        )
    return all_stats


def _score_element(element: Element, stats: _ElementStats) -> float:
    """Score an element by its points, boosted for content markup or prose under a headline and penalized for links."""
    if not stats.points:
        return 0.0
    hints = (
        2 * (element.tag == "article")
        + is_landmark(element)
        + bool(CONTENT_WORDS & extract_class_id_words(element))
    )
    hints += 2 * (stats.has_headline and stats.chars >= 2 * MIN_PROSE_CHARS)
    article_bonus = ARTICLE_POINTS * (
        element.tag == "article" and stats.has_headline and element.blocks > 1
    )
    return (stats.points * (1 + hints / 4) + 3 * hints + article_bonus) * (
        1 - stats.link_density
    )


def _find_best_container(
    page: Page, all_stats: list[_ElementStats], scores: list[float]
) -> tuple[int, float]:
    """Return the index of the best container and the top score.

    The top-scoring element is expanded to its enclosing article element, or else through wrappers that add no text.
    """
    best_index = max(range(len(scores)), key=scores.__getitem__)
    top_score, index = scores[best_index], best_index
    while index > 0:
        if page.elements[index].tag == "article":
            return index, top_score
        index = page.elements[index].parent
    while best_index > 0 and not is_landmark(page.elements[best_index]):
        if (
            all_stats[page.elements[best_index].parent].chars
            > all_stats[best_index].chars
        ):
            break
        best_index = page.elements[best_index].parent
    return best_index, top_score


def _should_include_sibling(
    sibling: Element,
    stats: _ElementStats,
    score: float,
    container: Element,
    top_score: float,
) -> bool:
    if (sibling.tag, sibling.names) == (container.tag, container.names) and (
        container.names or container.tag == "section"
    ):
        return True
    if is_landmark(container):
        return sibling.tag == container.tag and score >= SIBLING_SCORE_RATIO * top_score
    if sibling.tag in HEADING_TAGS or sibling.tag in FLOW_TAGS:
        return stats.link_density == 0
    if sibling.tag in PARAGRAPH_TAGS:
        return stats.link_density <= (0.25 if stats.chars >= MIN_PROSE_CHARS else 0)
    # Use own_points: comment threads and teaser lists score through many small children but have no direct paragraphs.
    return stats.own_points * (1 - stats.link_density) >= max(
        SIBLING_SCORE_RATIO * top_score, MIN_SIBLING_POINTS
    )


def extract_article_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, one per line."""
    page = parse(html)
    is_boilerplate = detect_boilerplate(page)
    all_stats = _compute_element_stats(page, is_boilerplate)
    scores = [
        _score_element(element, stats)
        for element, stats in zip(page.elements, all_stats)
    ]
    best_index, top_score = _find_best_container(page, all_stats, scores)
    container = page.elements[best_index]
    child_counts = Counter(element.parent for element in page.elements)

    is_included = [index == best_index for index in range(len(page.elements))]
    for index, (element, stats) in enumerate(zip(page.elements, all_stats)):
        if index in (0, best_index) or not stats.chars:
            continue
        is_sibling = element.parent == container.parent
        if (
            is_included[element.parent]
            or is_sibling
            and _should_include_sibling(
                element, stats, scores[index], container, top_score
            )
        ):
            is_group = element.tag not in PARAGRAPH_TAGS and (
                child_counts[index] > 1 or stats.link_chars == stats.chars
            )
            is_included[index] = not (
                is_group and stats.link_density > LINK_LIST_DENSITY
            )
    return "\n".join(
        block.text
        for block in page.blocks
        if is_included[block.owner] and not is_boilerplate[block.holder]
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html`` with boilerplate and markup removed.

    Character references are decoded and whitespace within a block is collapsed to one space. A null, empty or
    boilerplate-only page yields an empty text. Malformed, truncated and deeply nested markup is parsed best-effort.
    Score ties go to the first container. Rows are processed independently, including duplicates.
    """

    @F.arrow_udf("string")
    def extract_articles(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py() or "") for html in documents],
            pa.string(),
        )

    return pages.withColumn("text", extract_articles("html"))
