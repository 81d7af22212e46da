"""Parse possibly malformed HTML into a flattened element tree and its visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav
    ol search section table tbody td tfoot thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup, and elements whose content is not rendered as text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# A start tag implicitly closes the nearest open element in the first tuple, unless one in the second was opened later.
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Every alternative also matches at the end of the input, so unterminated markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
         |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True)
class Element:
    """An HTML element.

    ``parent`` is an index into ``Page.elements``, ``names`` holds the class and id, and ``blocks`` is the number of
    text blocks in the element's subtree.
    """

    tag: str
    parent: int
    names: str = ""
    role: str = ""
    hidden: bool = False
    in_link: bool = False
    blocks: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries. ``owner`` is the index of the innermost enclosing block element.

    ``holder`` equals ``owner``, unless the text is outside a paragraph and entirely within an inline element, in which
    case it is the index of that element.
    """

    owner: int
    holder: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """Elements and text blocks in document order. Element 0 is the root, and parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[Block] = field(default_factory=list)


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self.open, self.owners = [0], [0]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pending: list[str] = []
        self.link_chars, self.after_break = 0, False
        # The innermost element enclosing all pending text, and the minimum stack depth since that text began.
        self.holder, self.held_depth = 0, 0

    def text(self, raw_text: str) -> None:
        element = self.page.elements[self.open[-1]]
        if raw_text and not element.hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pending.append(text)
            self.link_chars += len(" ".join(text.split())) if element.in_link else 0
            if not text.isspace():
                self.after_break, self.held_depth = False, self.held_depth or len(
                    self.open
                )
                self.holder = self.open[self.held_depth - 1]

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag in BLOCK_TAGS:
            self._close_from(self._depth("p"))
        element = self._element(tag, attributes)
        # A single <br> counts as whitespace; two in a row start a new paragraph.
        if not element.hidden and (
            tag in BLOCK_TAGS or tag == "br" and self.after_break
        ):
            self.end_block()
        elif tag == "br":
            self.pending.append(" ")
            self.after_break = True
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.page.elements))
            self.owners.append(self.open[-1] if tag in BLOCK_TAGS else self.owners[-1])
            self.page.elements.append(element)

    def end(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        element = self.page.elements[self.open[depth]]
        # The end tag of an inline formatting element does not close a block that was opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or element.hidden
            or self.owners[depth] == self.owners[-1]
        ):
            self._close_from(depth)
        if tag == "p" and not depth:
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            owner = self.owners[-1]
            holder = (
                owner
                if self.page.elements[owner].tag in PARAGRAPH_TAGS
                else self.holder
            )
            self.page.blocks.append(
                Block(owner, holder, text, min(self.link_chars, len(text)))
            )
            self.page.elements[owner].blocks += 1
        self.pending, self.link_chars, self.after_break, self.held_depth = (
            [],
            0,
            False,
            0,
        )

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self.page.elements[self.open[-1]]
        element = Element(
            tag,
            self.open[-1],
            hidden=parent.hidden or tag in NON_TEXT_TAGS,
            in_link=parent.in_link,
        )
        if attributes:
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            # Ignore a heading's id: it is an anchor generated from the heading text and does not indicate a role.
            element.names = f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}".strip()
            element.role = attrs.get("role", "").lower()
            element.in_link |= tag == "a" and "href" in attrs
            element.hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
            element.hidden |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        return element

    def _depth(self, tag: str) -> int:
        """Return the index in the ``open`` stack of the innermost element with this tag, or 0 if none is open."""
        depths = self.depths[tag]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while depth and len(self.open) > depth:
            element = self.page.elements[self.open[-1]]
            if element.tag in BLOCK_TAGS and not element.hidden:
                self.end_block()
            self.depths[element.tag].pop()
            self.open.pop()
            self.owners.pop()
            self.held_depth = min(self.held_depth, len(self.open))


def parse(html: str) -> Page:
    """Parse HTML into a ``Page`` in a single pass, without recursion."""
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        builder.text(html[pos : markup.start()])
        closing_slash, tag, attributes = markup.groups("")
        pos, tag = markup.end(), tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END[tag].search(html, pos).start()
            )
        elif tag:
            builder.start(tag, attributes)
    builder.text(html[pos:])
    builder.end_block()
    for element in reversed(builder.page.elements[1:]):
        builder.page.elements[element.parent].blocks += element.blocks
    return builder.page
