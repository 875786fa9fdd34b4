"""A lenient HTML parser that extracts a page's block-level elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
         |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|hidden|style", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol dl dt dd figure figcaption caption address summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "main article section div center details fieldset li table tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_TEXT_TAGS = frozenset(
    "button select datalist svg canvas object audio video template".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    header masthead footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login
    share sharing social comment comments reply replies discussion""".split()
)


@dataclass(slots=True)
class Element:
    """A block-level element. ``role`` hashes the tags and names on its DOM path, so it is stable across a template."""

    tag: str
    role: int
    parent: int
    depth: int
    is_furniture: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with its non-link length and the number of elements opened before it."""

    element: int
    text: str
    prose: int
    position: int


@dataclass
class Page:
    """Elements and text blocks in document order. Element 0 is the document root."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0, -1, 0)])
    blocks: list[Block] = field(default_factory=list)

    def totals(self, values: list[int]) -> list[int]:
        """Sum per-element values over each element's subtree, including the element itself."""
        totals = list(values)
        for i in range(len(self.elements) - 1, 0, -1):
            totals[self.elements[i].parent] += totals[i]
        return totals

    def prose(self, blocks: list[Block]) -> list[int]:
        """Count the non-link characters of the given blocks in each element's subtree."""
        char_counts = [0] * len(self.elements)
        for block in blocks:
            char_counts[block.element] += block.prose
        return self.totals(char_counts)


class _OpenTag(NamedTuple):
    """An open tag with its nearest block element (possibly itself), that element's stack level, and its text flags."""

    tag: str
    element: int
    level: int
    in_link: bool
    is_unseen: bool


def hash_token(path_hash: int, token: str) -> int:
    """Hash a token, seeded with its DOM path hash. The result fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(token.encode(), path_hash) >> 1


def _parse_attributes(source: str) -> tuple[str, bool, bool]:
    """Return an element's name without numeric ids, whether it has a boilerplate keyword, and whether it is hidden."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    classes = attributes.get("class", "")
    element_id = attributes.get("id", "")
    words = map(
        str.lower,
        _NAME_PART_PATTERN.findall(
            f"{classes} {element_id} {attributes.get('role', '')}"
        ),
    )
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )
    name = re.sub(r"[-_]\d+|\d{3,}", "", "".join(classes.split()[:1]) or element_id)
    return name, not _BOILERPLATE_KEYWORDS.isdisjoint(words), is_hidden


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = [_OpenTag("", 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._prose = 0

    def text(self, source: str) -> None:
        top = self._stack[-1]
        if not top.is_unseen:
            self._pieces.append(text := html.unescape(source))
            if not top.in_link:
                self._prose += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                prose_length = min(self._prose, len(text))
                position = len(self.page.elements)
                self.page.blocks.append(
                    Block(self._stack[-1].element, text, prose_length, position)
                )
            self._pieces, self._prose = [], 0

    def _close_down_to(self, level: int) -> None:
        if level <= self._stack[-1].level:
            self.end_block()
        while len(self._stack) > level:
            self._open_tags[self._stack.pop().tag] -= 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            # An inline end tag never closes a block element that was opened inside it.
            stop_level = (
                0
                if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
                else self._stack[-1].level
            )
            for level in range(len(self._stack) - 1, stop_level, -1):
                if self._stack[level].tag == tag:
                    return self._close_down_to(level)
        elif tag == "p":
            self.end_block()

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self.end_block()
            return
        has_relevant_attrs = attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(
            attributes
        )
        name, is_boilerplate, is_hidden = (
            _parse_attributes(attributes) if has_relevant_attrs else ("", False, False)
        )
        elements = self.page.elements
        top = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                parent_tag := elements[top.element].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(top.level)
                top = self._stack[-1]
            parent = elements[top.element]
            path_hash = hash_token(parent.role, f"<{tag} {name}")
            elements.append(
                Element(
                    tag,
                    path_hash,
                    top.element,
                    parent.depth + 1,
                    is_boilerplate or tag in _BOILERPLATE_TAGS,
                )
            )
            open_tag = _OpenTag(
                tag,
                len(elements) - 1,
                len(self._stack),
                top.in_link,
                top.is_unseen or is_hidden,
            )
        else:
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            skip_text = (
                top.is_unseen
                or is_hidden
                or tag in _NON_TEXT_TAGS
                or is_boilerplate
                and not in_code
            )
            open_tag = _OpenTag(
                tag, top.element, top.level, top.in_link or tag == "a", skip_text
            )
        self._stack.append(open_tag)
        self._open_tags[tag] += 1


def _drop_boilerplate(page: Page) -> None:
    """Remove text blocks inside boilerplate elements, unless the element wraps the article or its main heading."""
    elements = page.elements
    prose_lengths = page.prose(page.blocks)
    content_marker_counts = page.totals(
        [element.tag in ("h1", "main") for element in elements]
    )
    in_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        in_boilerplate[i] = element.is_furniture or in_boilerplate[element.parent]
        in_article[i] = element.tag in ("article", "main") or in_article[element.parent]
    has_other_prose = any(
        block.prose and not in_boilerplate[block.element] for block in page.blocks
    )

    for i, element in enumerate(elements[1:], 1):
        if element.is_furniture:
            is_wrapper = 2 * prose_lengths[i] > prose_lengths[0] and (
                content_marker_counts[i] or not has_other_prose
            )
            is_article_header = content_marker_counts[i] and in_article[i]
            wraps_article = is_wrapper and element.tag in (
                "div",
                "form",
                "section",
                "article",
                "main",
            )
            element.is_furniture = not (wraps_article or is_article_header)
        element.is_furniture |= elements[element.parent].is_furniture
    page.blocks = [
        block for block in page.blocks if not elements[block.element].is_furniture
    ]


def read_page(source: str) -> Page:
    """Parse any string as HTML. Scripts, styles, hidden elements and boilerplate produce no text blocks."""
    parser = _PageParser()
    offset = int(source.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > offset:
            parser.text(source[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(source[offset:])
    parser.end_block()
    _drop_boilerplate(parser.page)
    return parser.page
