"""Infer page templates from nested token equivalence classes and locate the main content slot."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from innflow.llm.page_tokens import (
    CONTAINER_TAGS,
    END,
    ROOT_KEY,
    START,
    TEXT,
    TextBlock,
    ParsedPage,
    token_kind,
)

# Element roles for the main slot search, ordered from weakest to strongest signal.
OTHER, HEADLINE, CONTAINER, MAIN, ARTICLE = range(5)
_TAG_ROLES = dict.fromkeys(CONTAINER_TAGS, CONTAINER) | {
    "h1": HEADLINE,
    "main": MAIN,
    "article": ARTICLE,
}

# Minimum share of its parent's prose a child needs to be the main slot, without and with a headline.
_DOMINANT_SHARE = 0.6
_MIN_HEADLINE_SHARE = 0.1

# Boilerplate keeps a small weight so that a host with only duplicate pages still has a main slot.
_FIXED_TEXT_WEIGHT = 0.02

_LINK_LIST_SHARE = 0.8


class TokenStats(NamedTuple):
    """Token totals over one or more pages. An element's ``prose`` covers only its direct blocks."""

    key: int
    parent: int | None
    role: int
    occurrences: int
    position: int
    prose: int
    blocks: int
    support: int = 1


class PageTemplate(NamedTuple):
    """Keys of a host's main content element (``main``) and boilerplate text blocks (``fixed``)."""

    main: int
    fixed: Collection[int]


def compute_token_stats(page: ParsedPage) -> list[TokenStats]:
    """Return stats for each distinct token on the page, using the position where it first occurs.

    Page chrome tokens have no parent.
    """
    parents = {element.key: element.parent.key for element in page.elements[1:]}
    roles = {
        element.key: _TAG_ROLES.get(element.tag, OTHER) for element in page.elements
    }
    prose = defaultdict(int)
    block_counts = defaultdict(int)
    for block in page.blocks:
        parents[block.key] = block.element.key
        prose[block.key] += block.prose
        prose[block.element.key] += block.prose
        block_counts[block.element.key] += 1
    first_positions = dict(
        zip(reversed(page.tokens), reversed(range(len(page.tokens))), strict=True)
    )
    return [
        TokenStats(
            key,
            parents.get(key),
            roles.get(key, OTHER),
            n,
            first_positions[key],
            prose[key],
            block_counts[key],
        )
        for key, n in Counter(page.tokens).items()
    ]


def find_invalid_classes(
    tokens: Iterable[int], classes: Sequence[Sequence[int]]
) -> set[int]:
    """Return the indexes of equivalence classes that are out of order or badly nested on a page.

    The tokens of a valid class always occur in the same order, and any class that starts between
    two of them also ends between them.
    """
    locations = {
        key: (i, pos)
        for i, members in enumerate(classes)
        for pos, key in enumerate(members)
    }
    invalid, open_classes = set(), {}
    for class_idx, pos in filter(None, map(locations.get, tokens)):
        if class_idx in invalid or open_classes.get(class_idx, 0) != pos:
            invalid.add(class_idx)
            open_classes.pop(class_idx, None)
            continue
        while pos and (inner_idx := open_classes.popitem()[0]) != class_idx:
            invalid.add(inner_idx)
        if pos + 1 < len(classes[class_idx]):
            open_classes[class_idx] = pos + 1
    return invalid.union(open_classes)


def _has_markup(members: Iterable[TokenStats]) -> bool:
    return any(token_kind(token.key) == START for token in members)


def find_boilerplate_keys(valid_classes: Collection[Sequence[TokenStats]]) -> set[int]:
    """Return keys of texts that co-occur with markup. Text that is merely frequent is content."""
    support = {
        token.key: token.support for members in valid_classes for token in members
    }
    with_markup = {
        token.key for members in filter(_has_markup, valid_classes) for token in members
    }
    texts = (
        token
        for members in valid_classes
        for token in members
        if token_kind(token.key) == TEXT
    )
    return {
        token.key
        for token in texts
        if token.key in with_markup or token.support == support.get(token.parent)
    }


def split_by_element(members: Iterable[TokenStats]) -> list[list[TokenStats]]:
    """Split an invalid class into one class per element and its direct texts, which always nest."""
    by_element = defaultdict(list)
    for token in members:
        by_element[
            token.parent if token_kind(token.key) == TEXT else token.key & ~END
        ].append(token)
    return [group for group in by_element.values() if _has_markup(group)]


class _Slot(NamedTuple):
    """Aggregated stats for the content between an element's start and end tags."""

    prose: float
    blocks: int
    headlines: float
    landmark: int


def _build_slot_tree(
    elements: Mapping[int, TokenStats],
    children: Mapping[int, list[int]],
    boilerplate_tokens: Iterable[TokenStats],
) -> dict[int, _Slot]:
    """Aggregate each element's non-boilerplate content bottom-up through the element tree."""
    boilerplate_prose = Counter()
    boilerplate_blocks = Counter()
    for token in boilerplate_tokens:
        boilerplate_prose[token.parent] += (1 - _FIXED_TEXT_WEIGHT) * token.prose
        boilerplate_blocks[token.parent] += (1 - _FIXED_TEXT_WEIGHT) * token.occurrences
    bfs_order = [ROOT_KEY]
    for key in bfs_order:
        bfs_order += children[key]
    slots = {}
    for key in reversed(bfs_order):
        element, child_slots = elements[key], [slots[child] for child in children[key]]
        if element.role == HEADLINE:
            slots[key] = _Slot(
                0, element.blocks, element.blocks - boilerplate_blocks[key], OTHER
            )
            continue
        slots[key] = _Slot(
            element.prose
            - boilerplate_prose[key]
            + sum(slot.prose for slot in child_slots),
            element.blocks + sum(slot.blocks for slot in child_slots),
            sum(slot.headlines for slot in child_slots),
            max([element.role, *(slot.landmark for slot in child_slots)]),
        )
    return slots


def find_main_slot(
    tokens: Collection[TokenStats], boilerplate_keys: Collection[int]
) -> int:
    """Return the key of the innermost element that contains the article.

    The search descends into the container with the headline, or else the one with most of the
    non-boilerplate prose. It stops at an ``article``, or where the headline is a sibling of the body.
    """
    elements = {token.key: token for token in tokens if token_kind(token.key) == START}
    children = defaultdict(list)
    for key in sorted(elements):
        children[elements[key].parent].append(key)
    slots = _build_slot_tree(
        elements, children, (token for token in tokens if token.key in boilerplate_keys)
    )

    def has_headline(key: int) -> bool:
        return 2 * slots[key].headlines > elements[key].occurrences

    def score_slot(key: int) -> tuple[bool, bool, float]:
        slot = slots[key]
        share = slots[key].prose / (slots[elements[key].parent].prose or 1)
        is_landmark = slot.landmark >= MAIN
        is_multi_block = slot.blocks > elements[key].occurrences
        has_main_headline = has_headline(key) and (
            is_landmark or share >= _MIN_HEADLINE_SHARE
        )
        return (
            has_main_headline,
            share >= _DOMINANT_SHARE and (is_landmark or is_multi_block),
            share,
        )

    key = ROOT_KEY
    while elements[key].role != ARTICLE:
        containers = [
            child for child in children[key] if elements[child].role >= CONTAINER
        ]
        best = max(containers, key=score_slot, default=None)
        if best is None or not any(score_slot(best)[:2]):
            break
        has_headline_child = any(
            elements[child].role < CONTAINER and has_headline(child)
            for child in children[key]
        )
        if has_headline_child and key != ROOT_KEY and slots[best].landmark < MAIN:
            break
        key = best
    return key


def _drop_link_lists(blocks: list[TextBlock]) -> list[TextBlock]:
    prose, char_counts = Counter(), Counter()
    for block in blocks:
        prose[block.element.key] += block.prose
        char_counts[block.element.key] += len(block.text)
    link_list_keys = {
        key for key in prose if prose[key] < (1 - _LINK_LIST_SHARE) * char_counts[key]
    }
    return [
        block
        for block in blocks
        if block.element.key not in link_list_keys or block.element.tag == "h1"
    ]


def _get_element_blocks(page: ParsedPage, key: int) -> list[TextBlock]:
    if key not in page.tokens:
        return []
    start = page.tokens.index(key)
    end = page.tokens.index(key + END)
    return _drop_link_lists(
        [block for block in page.blocks if start < block.position < end]
    )


def _get_article_blocks(
    page: ParsedPage, main_key: int, boilerplate_keys: Collection[int]
) -> list[TextBlock]:
    """Return the blocks of the template's main slot, or the page's own if its layout differs."""

    def content_tags(blocks: list[TextBlock]) -> set[str]:
        return {
            block.element.tag for block in blocks if block.key not in boilerplate_keys
        }

    template_blocks = (
        [] if main_key == ROOT_KEY else _get_element_blocks(page, main_key)
    )
    if "h1" in content_tags(template_blocks):
        return template_blocks
    fallback_blocks = _get_element_blocks(
        page, find_main_slot(compute_token_stats(page), boilerplate_keys)
    )
    matches_template = content_tags(template_blocks) and (
        "h1" not in content_tags(fallback_blocks)
        or template_blocks[0] in fallback_blocks
    )
    return template_blocks if matches_template else fallback_blocks


def extract_article_text(
    page: ParsedPage, template: PageTemplate | None, layout: PageTemplate | None = None
) -> str:
    """Extract the text in the template's main slot, prepending the headline if it precedes the slot.

    If there is no template, the slot is empty or the article is elsewhere, the main slot is inferred
    from the page alone. ``layout`` is the template of the page's secondary layout. It refines the
    host template, unless that layout consists only of duplicates of the page.
    """
    main_key, boilerplate_keys = (
        (template.main, set(template.fixed)) if template else (ROOT_KEY, set())
    )
    if layout:
        main_key, boilerplate_keys = layout.main, boilerplate_keys.union(layout.fixed)
    blocks = _get_article_blocks(page, main_key, boilerplate_keys)

    # If the headline and most blocks are classified as boilerplate, the host's pages are duplicates
    # of one article, so the shared text is the article itself.
    headlines = [block for block in blocks if block.element.tag == "h1"]
    mostly_boilerplate = 2 * sum(
        block.key in boilerplate_keys for block in blocks
    ) > len(blocks)
    is_duplicate = mostly_boilerplate and all(
        block.key in boilerplate_keys for block in headlines
    )
    if is_duplicate and layout:
        return extract_article_text(page, template)
    content_blocks = [
        block for block in blocks if is_duplicate or block.key not in boilerplate_keys
    ]
    if content_blocks and not headlines:
        preceding = (
            block
            for block in page.blocks
            if block.position < content_blocks[0].position
        )
        content_blocks[:0] = [
            block
            for block in preceding
            if block.element.tag == "h1" and block.key not in boilerplate_keys
        ][-1:]
    return " ".join(block.text for block in content_blocks)
