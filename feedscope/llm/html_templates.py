"""Infer a host's template as nested equivalence classes of tokens, and use it to extract a page's main text.

Tokens emitted by the same template fragment occur equally often on every page, so they share an occurrence vector
(Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). A frequent class of such tokens is
valid if it contains markup, is consistently ordered and nests inside valid classes. Its text tokens are then static
text, and its elements are data slots. The main text comes from the slot with most of the host's variable prose.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

from feedscope.llm.html_pages import CONTAINER_TAGS, ROOT_TOKEN, Block, Element, Page

_ENTRY_DTYPE = np.dtype("<i8, <i4, <i4, <i8, <f4, <f4, ?")
# Sentinel class for frequent text that is not static template text. Used only to detect near-duplicate pages.
_COPIED = -1

# Give static text a small weight so that a host whose pages are all duplicates still has a main slot.
_FIXED_WEIGHT = 0.1
_TITLE_BONUS = 4
_DOMINANCE_RATIO = 1.5


class TokenCounts(NamedTuple):
    """Token statistics aggregated over a host's pages. `vector` is a checksum of the per-page occurrence counts."""

    token: int
    parent: int
    is_element: bool
    pages: int
    occurrences: int
    vector: int
    place: float
    prose: int


class TemplateEntry(NamedTuple):
    """A template token. `varying` and `fixed` are its subtree's mean prose lengths over the pages containing it."""

    token: int
    equivalence_class: int
    rank: int
    pages: int
    varying: float
    fixed: float
    is_optional_list: bool


def infer_template(frequent_tokens: list[TokenCounts]) -> bytes:
    """Build a serialized template from a host's frequent tokens, which must include the root."""
    classes = defaultdict(list)
    for stats in sorted(frequent_tokens, key=lambda stats: (stats.place, stats.token)):
        classes[stats.pages, stats.occurrences, stats.vector].append(stats)
    # Classes with text but no markup come from duplicated articles, not from the template.
    classes = [
        members
        for members in classes.values()
        if any(stats.is_element for stats in members)
    ]
    stats_by_token = {stats.token: stats for members in classes for stats in members}
    static_lengths = Counter()
    for text in (
        stats
        for stats in stats_by_token.values()
        if stats.prose and not stats.is_element
    ):
        ancestor = text
        while ancestor.token != ROOT_TOKEN:
            ancestor = stats_by_token[ancestor.parent]
            static_lengths[ancestor.token] += text.prose
    entries = [
        TemplateEntry(
            stats.token,
            class_id,
            rank,
            stats.pages,
            (stats.prose - static_lengths[stats.token]) / stats.pages,
            static_lengths[stats.token] / stats.pages,
            stats.pages < min(stats.occurrences, stats_by_token[ROOT_TOKEN].pages),
        )
        for class_id, members in enumerate(classes)
        for rank, stats in enumerate(members)
    ]
    duplicate_texts = sorted(
        text
        for text in frequent_tokens
        if text.prose and text.token not in stats_by_token
    )
    entries += [
        TemplateEntry(
            text.token, _COPIED, 0, text.pages, 0, 0, text.pages < text.occurrences
        )
        for text in duplicate_texts
    ]
    return np.array(entries, _ENTRY_DTYPE).tobytes()


def deserialize_template(stored: bytes | None) -> dict[int, TemplateEntry]:
    return {
        fields[0]: TemplateEntry(*fields)
        for fields in np.frombuffer(stored or b"", _ENTRY_DTYPE).tolist()
    }


def get_main_text(page: Page, template: dict[int, TemplateEntry]) -> str:
    """Return the text blocks in the page's main slot, one per line, excluding static text and boilerplate."""
    template = _get_valid_entries(page, template)
    slot = _find_main_slot(page, template)
    slot_entry = template.get(slot.token)
    is_mostly_static = (
        slot_entry is not None and 4 * slot_entry.varying < slot_entry.fixed
    )
    template = _drop_duplicate_article_tokens(page, slot, template)
    in_list = _mark_list_elements(page, slot, template)

    def is_content(block: Block) -> bool:
        if block.token in template and not is_mostly_static:
            return False
        # Treat a link-only block as a menu, unless it is in an article or its slot contains prose on other pages.
        parent_entry = template.get(block.element.token)
        return bool(
            block.prose
            or slot.tag == "article"
            or (parent_entry.varying >= 1 if parent_entry else slot is not page.root)
        )

    blocks = [
        block for block in page.blocks if block.element in in_list and is_content(block)
    ]
    if slot.tag != "article" and any(
        block.prose > 1 and not in_list[block.element] for block in blocks
    ):
        # Drop trailing records that appear on only some pages: they are reader comments or teasers.
        while in_list[blocks[-1].element]:
            blocks.pop()
    return "\n".join(block.text for block in blocks)


def _drop_duplicate_article_tokens(
    page: Page, slot: Element, template: dict[int, TemplateEntry]
) -> dict[int, TemplateEntry]:
    """Return the template without tokens that are frequent only because the page's article has near-duplicates.

    Text found on only some of a host's pages counts as article content if it outweighs the slot's page-specific prose
    (excluding record lists), or if it is a title the slot lacks on other pages. So do tokens on as many pages or fewer.
    """
    if slot.token not in template:
        return template
    in_list = _mark_list_elements(page, slot, template)
    slot_pages = template[slot.token].pages
    article_length, duplicate_count, length_by_page_count = 0, 0, Counter()
    for block in (block for block in page.blocks if block.element in in_list):
        entry, in_record = template.get(block.token), in_list[block.element]
        if entry is None:
            article_length += 0 if in_record else block.prose
        elif entry.pages < template[ROOT_TOKEN].pages and not (
            in_record and entry.is_optional_list
        ):
            length_by_page_count[entry.pages] += block.prose
            if (
                block.element.tag == "h1"
                and entry.equivalence_class != _COPIED
                and entry.pages < slot_pages
            ):
                duplicate_count = max(duplicate_count, entry.pages)
    while length_by_page_count.total() > article_length:
        min_page_count = min(length_by_page_count)
        duplicate_count, article_length = max(
            duplicate_count, min_page_count
        ), article_length + length_by_page_count.pop(min_page_count)
    # If all pages with this slot share the text, keep the element tokens to separate records and menus from the article.
    layout_tokens = (
        {element.token for element in page.elements}
        if duplicate_count == slot_pages
        else ()
    )
    static_entries = (
        entry for entry in template.values() if entry.equivalence_class != _COPIED
    )
    return {
        entry.token: entry
        for entry in static_entries
        if entry.pages > duplicate_count or entry.token in layout_tokens
    }


def _mark_list_elements(
    page: Page, slot: Element, template: dict[int, TemplateEntry]
) -> dict[Element, bool]:
    """Map each non-boilerplate element in the slot to whether it belongs to a record list."""
    in_list = {slot: False}
    for element in page.elements:
        if element.parent in in_list and not element.is_furniture:
            in_list[element] = in_list[element.parent] or _is_record(element, template)
    return in_list


def _get_valid_entries(
    page: Page, template: dict[int, TemplateEntry]
) -> dict[int, TemplateEntry]:
    """Return entries for the page's tokens whose own and enclosing classes appear in template order."""
    page_entries = [template[token] for token in page.token_counts if token in template]
    last_rank, out_of_order_classes = {}, set()
    for entry in page_entries:
        if entry.rank < last_rank.get(entry.equivalence_class, 0):
            out_of_order_classes.add(entry.equivalence_class)
        last_rank[entry.equivalence_class] = entry.rank
    valid_entries = {
        entry.token: entry
        for entry in page_entries
        if entry.equivalence_class not in out_of_order_classes
    }
    if out_of_order_classes:
        child_parent_pairs = [
            (element, element.parent) for element in page.elements[1:]
        ]
        for child, parent in child_parent_pairs + [
            (block, block.element) for block in page.blocks
        ]:
            if parent.token not in valid_entries:
                valid_entries.pop(child.token, None)
    return valid_entries


def _is_record(element: Element, template: dict[int, TemplateEntry]) -> bool:
    return (
        element.tag in ("div", "section")
        and element.token in template
        and template[element.token].is_optional_list
    )


def _find_main_slot(page: Page, template: dict[int, TemplateEntry]) -> Element:
    """Return the top-scoring article, or else the innermost container that dominates its siblings and has the title."""

    def get_weight(element: Element) -> float:
        entry = (
            template.get(element.token)
            if page.token_counts[element.token] == 1
            else None
        )
        return entry.varying + _FIXED_WEIGHT * entry.fixed if entry else element.prose

    def get_score(element: Element) -> float:
        return get_weight(element) * (_TITLE_BONUS if element.has_title else 1)

    semantic_elements = [
        element
        for element in page.elements
        if element.prose and element.tag in ("article", "main")
    ]
    slot = max(
        (element for element in semantic_elements if element.tag == "main"),
        key=get_score,
        default=page.root,
    )
    article = max(
        (element for element in semantic_elements if element.tag == "article"),
        key=get_score,
        default=None,
    )
    if article and (
        article.has_title or _TITLE_BONUS * get_weight(article) >= get_weight(slot)
    ):
        return article
    while True:
        containers = [
            child
            for child in slot.children
            if child.prose and child.tag in CONTAINER_TAGS
        ]
        best = max(
            (child for child in containers if page.token_counts[child.token] == 1),
            key=get_score,
            default=None,
        )
        if best is None or get_score(best) < _DOMINANCE_RATIO * (
            get_weight(slot) - get_weight(best)
        ):
            return slot
        would_lose_title = slot.has_title and not best.has_title
        if would_lose_title and (
            slot is not page.root or any(child.tag == "h1" for child in slot.children)
        ):
            return slot
        slot = best
