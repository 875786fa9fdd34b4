"""Infer a host's page template from equivalence classes of tokens, following Arasu and Garcia-Molina.

A token is an element or a text block, distinguished by its DOM path. Tokens with the same occurrence count on every
page come from the same part of the template and form an equivalence class. Classes nest like their elements. Text in a
class that also contains markup is boilerplate. All other text fills a slot, and the slot with the most is the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from sensorloom.llm.markup import HEADINGS, PROSE_TAGS, Block, Page, hash_token

# Minimum number of pages needed to treat a token as recurring.
MIN_PAGES = 3
# A few articles may share a paragraph by chance, but this many are unlikely to.
_MIN_CONFIDENT_PAGES = 6
TEXT, HEADING, PARAGRAPH, PROSE, ARTICLE, TABULAR, CONTAINER = range(7)
_TAG_KINDS = {
    **dict.fromkeys(PROSE_TAGS, PROSE),
    **dict.fromkeys(HEADINGS, HEADING),
    **dict.fromkeys(("table", "tr", "td", "th"), TABULAR),
    "p": PARAGRAPH,
    "article": ARTICLE,
}
# A child with at least this share of its parent's variable prose is assumed to contain the article.
_MAIN_SHARE = 2 / 3
# Text in repeated records, such as comments and teasers, is down-weighted by this factor in that comparison.
_RECORD_WEIGHT = 0.1
# If less than this share of the prose varies, the pages are near-duplicates rather than instances of a template.
_MIN_VARYING_SHARE = 0.1


class Token(NamedTuple):
    """Statistics for a token, aggregated over the pages of a host that contain it.

    ``vector`` is a hash of the per-page occurrence counts, and ``fewest`` and ``most`` are their minimum and maximum.
    ``position`` is the sum of its first positions, and ``prose`` is the total length of its own non-link text.
    """

    token: int
    parent: int
    kind: int
    depth: int
    pages: int
    vector: int
    fewest: int
    most: int
    position: int
    prose: int


class Template(NamedTuple):
    """A page template: the article's role, the boilerplate classes (each in page order) and repeated record roles."""

    slot: int
    classes: list[list[int]]
    records: list[int]


def _text_token(page: Page, block: Block) -> int:
    return hash_token(page.elements[block.element].role, block.text)


def page_tokens(page: Page) -> list[Token]:
    """Compute token statistics for a single page, as if it were the host's only page."""
    first_seen: dict[int, tuple[int, int, int, int]] = {}
    counts: Counter[int] = Counter()
    prose_chars: Counter[int] = Counter()
    for i, element in enumerate(page.elements):
        if not element.is_furniture:
            parent = page.elements[element.parent].role if i else -1
            first_seen.setdefault(
                element.role,
                (
                    parent,
                    _TAG_KINDS.get(element.tag, CONTAINER),
                    element.depth,
                    2 * i + 1,
                ),
            )
            counts[element.role] += 1
    for block in page.blocks:
        element = page.elements[block.element]
        text_token = _text_token(page, block)
        first_seen.setdefault(
            text_token, (element.role, TEXT, element.depth + 1, 2 * block.position)
        )
        counts[text_token] += 1
        prose_chars[text_token] += block.prose
        prose_chars[element.role] += block.prose
    return [
        Token(
            token,
            parent,
            kind,
            depth,
            1,
            count,
            count,
            count,
            position,
            prose_chars[token],
        )
        for (token, count), (parent, kind, depth, position) in zip(
            counts.items(), first_seen.values()
        )
    ]


def nest_classes(tokens: list[Token]) -> list[list[Token]]:
    """Group tokens into equivalence classes, each sorted in page order. Parents must precede children in ``tokens``.

    Tokens that share an occurrence vector but are nested under different classes cannot come from the same part of
    a template, so they are split.
    """
    classes: dict[tuple, list[Token]] = defaultdict(list)
    class_keys: dict[int, tuple] = {-1: (None, -1)}
    for token in tokens:
        vector, parent_key = (token.pages, token.vector, token.most), class_keys[
            token.parent
        ]
        # Text may also belong to the class enclosing its element's class, e.g. a fixed paragraph among variable ones.
        outer_key = (
            class_keys[parent_key[1]]
            if token.kind == TEXT and token.pages >= _MIN_CONFIDENT_PAGES
            else parent_key
        )
        nested_key = (vector, classes[parent_key][0].token if token.depth else -1)
        class_keys[token.token] = key = next(
            (k for k in (parent_key, outer_key) if k[0] == vector), nested_key
        )
        classes[key].append(token)
    return [
        sorted(members, key=lambda token: token.position)
        for members in classes.values()
    ]


def _record_roles(classes: list[list[Token]]) -> set[int]:
    """Return the container roles of classes that repeat within a page and have multiple fields but no heading."""
    return {
        members[0].token
        for members in classes
        if members[0].most > 1
        and members[0].kind in (CONTAINER, ARTICLE)
        and sum(token.kind != TEXT and token.prose > 0 for token in members) > 1
        and all(token.kind != HEADING for token in members)
    }


def _find_main_slot(
    elements: list[Token], variable_chars: dict[int, int], record_roles: set[int]
) -> int:
    """Find the article's role by descending from the root while one fixed child holds most of the variable prose."""
    in_record = set(record_roles)
    children = defaultdict(list)
    for token in elements:
        children[token.parent].append(token)
        if token.parent in in_record:
            in_record.add(token.token)
    scores: Counter[int] = Counter()
    for token in reversed(elements):
        scores[token.token] += variable_chars[token.token] * (
            _RECORD_WEIGHT if token.token in in_record else 1
        )
        scores[token.parent] += scores[token.token]

    slot = elements[0]
    while slot.kind != ARTICLE and children[slot.token]:
        articles = [
            child
            for child in children[slot.token]
            if child.kind == ARTICLE and child.most == 1
        ]
        best = max(
            articles or children[slot.token], key=lambda child: scores[child.token]
        )
        is_fixed = (
            best.most == 1 or best.fewest == best.most and best.pages >= MIN_PAGES
        )
        has_paragraphs = any(
            child.kind == PARAGRAPH and scores[child.token]
            for child in children[slot.token]
        )
        is_dominant = scores[best.token] >= _MAIN_SHARE * scores[slot.token]
        has_article = (
            best.kind >= ARTICLE and is_dominant and not (slot.depth and has_paragraphs)
        )
        if not (
            is_fixed
            and has_article
            or articles
            and scores[best.token] >= _RECORD_WEIGHT * scores[slot.token]
        ):
            break
        slot = best
    return slot.token


def infer_template(frequent_tokens: Iterable[Token]) -> Template | None:
    """Infer a template from a host's frequent tokens, or return ``None`` if its pages are near-duplicates."""
    tokens = sorted(frequent_tokens, key=lambda token: (token.depth, token.token))
    elements = [token for token in tokens if token.kind != TEXT]
    recurring_chars = sum(
        token.prose
        for token in tokens
        if token.kind == TEXT and token.pages >= MIN_PAGES
    )
    if recurring_chars > (1 - _MIN_VARYING_SHARE) * sum(
        token.prose for token in elements
    ):
        return None
    classes = nest_classes(tokens)
    boilerplate_classes = [
        members
        for members in classes
        if members[0].pages >= MIN_PAGES
        and len({token.kind == TEXT for token in members}) == 2
    ]
    variable_chars = {token.token: token.prose for token in elements}
    for token in (
        token
        for members in boilerplate_classes
        for token in members
        if token.kind == TEXT
    ):
        variable_chars[token.parent] -= token.prose
    record_roles = _record_roles(classes)
    class_tokens = [
        [token.token for token in members] for members in boilerplate_classes
    ]
    return Template(
        _find_main_slot(elements, variable_chars, record_roles),
        class_tokens,
        sorted(record_roles),
    )


def _slot_blocks(page: Page, template: Template) -> list[Block]:
    """Return the blocks that are neither boilerplate nor navigation menus.

    A class counts as boilerplate only if its tokens appear on the page in template order.
    """
    text_tokens = [_text_token(page, block) for block in page.blocks]
    first_seen = {
        element.role: 2 * i + 1
        for i, element in reversed(list(enumerate(page.elements)))
    }
    first_seen.update(
        (text_token, 2 * block.position)
        for text_token, block in zip(reversed(text_tokens), reversed(page.blocks))
    )
    boilerplate: set[int] = set()
    for members in template.classes:
        positions = [first_seen[token] for token in members if token in first_seen]
        if positions == sorted(positions):
            boilerplate.update(members)

    content_scores: Counter[int] = Counter()
    for block in page.blocks:
        element = page.elements[block.element]
        content_scores[element.role] += (
            1 if element.tag in HEADINGS else 4 * block.prose - len(block.text)
        )
    return [
        block
        for block, text_token in zip(page.blocks, text_tokens)
        if text_token not in boilerplate
        and content_scores[page.elements[block.element].role] > 0
    ]


def main_text(page: Page, template: Template | None) -> str:
    """Extract the article text, one block per line. Fall back to single-page inference if no template matches."""
    elements = page.elements
    if template is None or all(element.role != template.slot for element in elements):
        template = infer_template(page_tokens(page))._replace(
            classes=template.classes if template else []
        )
    blocks = _slot_blocks(page, template)
    prose_chars = page.prose(blocks)
    slot = max(
        (i for i, element in enumerate(elements) if element.role == template.slot),
        key=prose_chars.__getitem__,
    )

    in_record = {slot: False}
    for i in range(slot + 1, len(elements)):
        if elements[i].parent in in_record:
            in_record[i] = (
                in_record[elements[i].parent] or elements[i].role in template.records
            )
    article = [block for block in blocks if block.element in in_record]
    # Drop records after the article's last paragraph, since they are comments or teasers.
    if any(
        elements[block.element].tag == "p" and not in_record[block.element]
        for block in article
    ):
        while in_record[article[-1].element]:
            article.pop()
    if article and all(elements[block.element].tag != "h1" for block in article):
        article[:0] = [
            block
            for block in blocks
            if block.element < slot and elements[block.element].tag == "h1"
        ][-1:]
    return "\n".join(block.text for block in article)
