"""Separate web page boilerplate, such as menus, ads and reader comments, from candidate article content."""

from __future__ import annotations

import re
from dataclasses import dataclass

from fleetcast.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles and class/id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header label menu nav search".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer discussion disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Tags, ARIA roles and class/id words that indicate article content.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)

# Boilerplate markers that site builders also use on elements that wrap an article.
WRAPPER_MARKERS = frozenset({"form", "sidebar", "widget"})

MIN_PROSE_CHARS = 80
MIN_ARTICLE_PARAGRAPHS = 3

# Names that describe other parts of the page ("has-comments") or the article's topic ("tag-cookies"), not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|(?<!\S)(?:category|tag)-\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


@dataclass(slots=True)
class _ContentStats:
    """Statistics for an element's subtree: non-link characters, prose paragraphs and article signals."""

    chars: int = 0
    prose: int = 0
    headline: bool = False
    main: bool = False
    content_name: bool = False


def extract_class_id_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class and id, skipping names that do not describe the element."""
    return {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", element.names))
    }


def is_landmark(element: Element) -> bool:
    """Return whether an element's tag or ARIA role is ``article`` or ``main``."""
    return element.tag in CONTENT_TAGS or element.role in CONTENT_TAGS


def _find_boilerplate_markers(page: Page) -> list[set[str]]:
    """Return each element's boilerplate markers. A container starting with a heading like "3 Comments" also gets one."""
    markers = [
        extract_class_id_words(element) & BOILERPLATE_WORDS if element.names else set()
        for element in page.elements
    ]
    for element, element_markers in zip(page.elements, markers):
        element_markers |= {element.tag} & BOILERPLATE_TAGS | {
            element.role
        } & BOILERPLATE_ROLES
    max_owner_index = 0
    for block in page.blocks:
        owner = page.elements[block.owner]
        if (
            owner.tag in HEADING_TAGS
            and owner.tag != "h1"
            and owner.parent > max_owner_index > 0
        ):
            markers[owner.parent] |= (
                {"comments"} if _COMMENTS_HEADING.fullmatch(block.text) else set()
            )
        max_owner_index = max(max_owner_index, block.owner)
    return markers


def _compute_content_stats(page: Page, markers: list[set[str]]) -> list[_ContentStats]:
    stats = [_ContentStats() for _ in page.elements]
    for block in page.blocks:
        stats[block.owner].chars += len(block.text) - block.link_chars
        stats[block.owner].prose += (
            len(block.text) - block.link_chars >= MIN_PROSE_CHARS
        )
    for index in range(len(stats) - 1, 0, -1):
        element = page.elements[index]
        element_stats = stats[index]
        element_stats.headline |= element.tag == "h1"
        element_stats.main |= "main" in (element.tag, element.role)
        element_stats.content_name |= bool(
            element.names
            and not markers[index]
            and CONTENT_WORDS & extract_class_id_words(element)
        )
        parent_stats = stats[element.parent]
        parent_stats.chars += element_stats.chars
        parent_stats.prose += element_stats.prose
        parent_stats.headline |= element_stats.headline
        parent_stats.main |= element_stats.main
        parent_stats.content_name |= element_stats.content_name
    return stats


def _propagate_boilerplate_flags(
    page: Page, markers: list[set[str]], stats: list[_ContentStats], lenient: bool
) -> list[bool]:
    """Propagate boilerplate flags down the tree. ``in_header`` tracks elements flagged only by an article's own header."""
    is_boilerplate, in_header, in_article, in_landmark = (
        [False] * len(page.elements) for _ in range(4)
    )
    for index, element in enumerate(page.elements[1:], 1):
        parent = element.parent
        element_stats = stats[index]
        element_markers = markers[index]
        in_article[index] = in_article[parent] or page.elements[parent].tag == "article"
        in_landmark[index] = in_landmark[parent] or is_landmark(page.elements[parent])
        if 2 * element_stats.chars > stats[0].chars:
            if is_landmark(element) and (element_stats.headline or element_stats.main):
                continue
            is_explicit_boilerplate = element.tag != "form" and (
                element.tag in BOILERPLATE_TAGS or element.role in BOILERPLATE_ROLES
            )
            may_be_wrapper = (
                element_stats.prose >= MIN_ARTICLE_PARAGRAPHS
                if element.tag == "form"
                else element_stats.content_name
            )
            may_be_wrapper = (
                element_markers <= WRAPPER_MARKERS
                and may_be_wrapper
                or element_markers == {"widget"}
                and in_landmark[index]
            )
            if not is_explicit_boilerplate and (
                element_stats.headline
                or element_stats.main
                or lenient
                and may_be_wrapper
            ):
                element_markers = set()
        elif element.tag == "article" and in_article[index]:
            element_markers = {"reply"}

        is_header = element_markers == {"header"} and (
            in_landmark[index] or element.tag in HEADING_TAGS
        )
        in_header[index] = (
            in_header[parent]
            and element_markers <= {"header"}
            or is_header
            and not is_boilerplate[parent]
        )
        is_article_heading = in_header[index] and element.tag in HEADING_TAGS
        is_boilerplate[index] = (
            is_boilerplate[parent] or bool(element_markers)
        ) and not is_article_heading
    return is_boilerplate


def detect_boilerplate(page: Page) -> list[bool]:
    """Return a flag for each element indicating whether it is boilerplate or is nested inside boilerplate.

    Headings in an article's own headers are kept, and a nested article is treated as a reader comment.

    Some sites wrap the whole page in a form, an element named like "sidebar-left", or an unclosed menu. These markers
    do not apply to an element that contains most of the page's text as well as its headline or main landmark.
    If no article and almost no text remain, a lenient pass accepts weaker evidence that a form, sidebar or widget
    is only a wrapper.
    """
    markers = _find_boilerplate_markers(page)
    stats = _compute_content_stats(page, markers)
    is_boilerplate = _propagate_boilerplate_flags(page, markers, stats, lenient=False)
    remaining_chars = sum(
        len(block.text) - block.link_chars
        for block in page.blocks
        if not is_boilerplate[block.holder]
    )
    if remaining_chars >= MIN_PROSE_CHARS or any(
        element.tag == "article" and not flagged
        for element, flagged in zip(page.elements, is_boilerplate)
    ):
        return is_boilerplate
    return _propagate_boilerplate_flags(page, markers, stats, lenient=True)
