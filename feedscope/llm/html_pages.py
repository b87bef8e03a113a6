"""Parse an HTML page into a tree of block elements and their text blocks.

Elements and text blocks are the tokens used for template inference. A token's ID is a hash of its full path from
the root, so the same tag or text under two different paths produces two different tokens.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

ROOT_TOKEN = 0
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noscript)(?=[\s>]) (?:[^>]*/> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects int conversion of thousands of digits, and such a value is not a valid code point anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS
_BLOCK_TAGS |= set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer".split()
)
_BLOCK_TAGS |= set(
    "header hgroup li menu nav ol p pre summary tfoot th thead ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, ARIA roles and class or ID keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)


class Element:
    """A block element. `prose` counts the characters in its subtree, excluding links, headings and boilerplate."""

    __slots__ = (
        "tag",
        "token",
        "parent",
        "children",
        "is_furniture",
        "has_title",
        "has_main",
        "prose",
    )

    def __init__(
        self, tag: str, token: int, parent: Element | None, is_boilerplate: bool
    ):
        self.tag = tag
        self.token = token
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.children: list[Element] = []
        self.has_title = tag == "h1"
        self.has_main = tag == "main"
        self.prose = 0


class Block(NamedTuple):
    element: Element
    token: int
    text: str
    prose: int


class Page:
    """A parsed page with `elements` and `blocks` in document order. Parsing of malformed HTML is best-effort."""

    def __init__(self, markup: str):
        self.root = Element("body", ROOT_TOKEN, None, False)
        self.elements, self.blocks = [self.root], []
        self._tokens = [ROOT_TOKEN]
        self._open = self.root
        self._open_tags = Counter()
        self._siblings = Counter()
        self._muted = []
        self._in_link = False
        self._texts = []
        self._linked = 0
        parts = _MARKUP.split(markup)
        self._read_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._read_text(text)
        self._end_block()
        self._weigh()
        # Keys are ordered by first occurrence.
        self.token_counts = Counter(self._tokens)

    def _read_text(self, text: str) -> None:
        if not self._muted:
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._linked += len(text) + 3 if self._in_link else 0

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            prose_length = (
                1
                if self._open.tag in HEADING_TAGS
                else max(len(text) - self._linked, 0)
            )
            self._tokens.append(_hash_token(" " + text, self._open))
            self.blocks.append(Block(self._open, self._tokens[-1], text, prose_length))
            self._open.prose += prose_length
        self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _NO_CONTENT_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            is_nested = self._muted and self._muted[-1][0] == tag
            if (
                is_nested
                or tag in _BOILERPLATE_TAGS
                or _parse_attributes(attributes)[1]
            ) and not attributes.endswith("/"):
                self._muted.append((tag, self._open))

    def _start_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_block()
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        token = _hash_token(f"{tag}.{name}", self._open)
        if not name and tag in ("div", "table", "td"):
            # Distinguish unnamed layout elements by their position among unnamed siblings with the same tag.
            self._siblings[self._open, token] += 1
            token = _hash_token(
                f"{tag}#{self._siblings[self._open, token]}", self._open
            )
        in_article = self._open_tags["article"] > 0
        is_page_header = (
            tag == "header" and not in_article and not self._open_tags["main"]
        )
        is_boilerplate = (
            is_boilerplate
            or is_page_header
            or tag in _BOILERPLATE_TAGS
            or (tag == "article" and in_article)
        )
        element = Element(tag, token, self._open, is_boilerplate)
        self._open.children.append(element)
        self.elements.append(element)
        self._tokens.append(token)
        self._open = element
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            open_count = self._open_tags[tag]
            while open_count and self._open_tags[tag] == open_count:
                self._close()
        else:
            self._in_link &= tag != "a"
            if self._muted and self._muted[-1][0] == tag:
                self._muted.pop()

    def _close(self) -> None:
        while self._muted and self._muted[-1][1] is self._open:
            self._muted.pop()
        self._open_tags[self._open.tag] -= 1
        self._open, self._in_link = self._open.parent, False

    def _weigh(self) -> None:
        """Resolve boilerplate flags, then aggregate prose lengths and title flags over the remaining elements."""
        direct_prose_lengths = [element.prose for element in self.elements]
        self._add_up()
        half_page_length = self.root.prose / 2
        for element, prose_length in zip(self.elements, direct_prose_lengths):
            # A form or layout class that wraps the whole article does not make it boilerplate.
            wraps_page = element.has_main or (
                element.has_title and element.prose > half_page_length
            )
            parent_is_boilerplate = (
                element.parent is not None and element.parent.is_furniture
            )
            element.is_furniture = parent_is_boilerplate or (
                element.is_furniture and not wraps_page
            )
            element.has_title = element.tag == "h1" and not element.is_furniture
            element.prose = 0 if element.is_furniture else prose_length
        self._add_up()

    def _add_up(self) -> None:
        for element in self.elements[:0:-1]:
            element.parent.prose += element.prose
            element.parent.has_title |= element.has_title
            element.parent.has_main |= element.has_main


def _hash_token(label: str, parent: Element) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent.token) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name (its first class, or else its ID, with digits removed) and its boilerplate flag."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    split_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] or [""] for name in names
    ]
    # Skip classes such as "has-sidebar" or "tag-cookies", which describe the content rather than identify the element.
    identifying_names = (
        words
        for words in split_names
        if words[0] not in ("category", "has", "no", "tag", "with")
    )
    is_boilerplate = (
        any(not _BOILERPLATE_WORDS.isdisjoint(words) for words in identifying_names)
        or values.get("role", "").lower() in _BOILERPLATE_ROLES
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    return "-".join(split_names[0]) if split_names else "", is_boilerplate
