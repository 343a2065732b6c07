"""Parse HTML, including malformed markup, into block elements and the leaf text blocks between their tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout role: blocks and form controls, breaks, elements skipped up to their end tag, and
# elements that contribute no page text. All other elements are treated as inline.
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form head header hgroup html label legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTEXTUAL_INLINE_TAGS = frozenset({"button", "label"})
_BREAK_TAGS = frozenset({"br", "hr"})
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "audio canvas iframe noembed noframes noscript script style textarea title video".split()
}
_HIDDEN_TAGS = frozenset(
    "annotation annotation-xml datalist select svg template".split()
)

# Start tags that implicitly end an unclosed <svg>, <datalist> or <select>.
_BREAKOUT_TAGS = {
    "svg": _BLOCK_TAGS
    | _BREAK_TAGS
    | frozenset("b code em i img small span strong sub sup u".split()),
    **dict.fromkeys(
        ("datalist", "select"),
        _BLOCK_TAGS - {"optgroup", "option"} | {"input", "select", "textarea"},
    ),
}

# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}

# This pattern never backtracks, so a page is parsed in one pass. An unterminated tag or comment consumes the rest.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*(?<=\d{9})")


class Element(NamedTuple):
    """A block element. Elements are indexed in document order, so a parent comes before its children."""

    tag: str
    attributes: str
    parent: int


class Block(NamedTuple):
    """A run of text between block tags, with its element index, link character count and leading inline tag."""

    text: str
    element: int
    link_chars: int
    lead_in: str


def _normalize_text(parts: list[str]) -> str:
    """Decode character references and collapse whitespace to single spaces."""
    decoded = (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", part)) if "&" in part else part
        for part in parts
    )
    return " ".join("".join(decoded).split())


class _HiddenTagStack:
    """Stack of open tags in a hidden element's subtree. Empty while visible text is being parsed."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self._counts = Counter()

    def open(self, tag: str) -> None:
        self.tags.append(tag)
        self._counts[tag] += 1

    def close(self, tag: str) -> bool:
        """Close the innermost element with this tag, and return whether one was open."""
        initial_count = self._counts[tag]
        while initial_count and self._counts[tag] == initial_count:
            self._counts[self.tags.pop()] -= 1
        return bool(initial_count)

    def close_all(self) -> None:
        self.tags.clear()
        self._counts.clear()

    def is_drawing(self) -> bool:
        return self._counts["svg"] > self._counts["foreignobject"]

    def cannot_hold(self, tag: str) -> bool:
        return (
            tag in _BREAKOUT_TAGS.get(self.tags[0], ())
            and not self._counts["foreignobject"]
        )


class Page:
    """A parsed page with its ``title``, ``elements`` and ``blocks``. Element 0 is the document root."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("", "", 0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_tags = Counter()
        self._unseen = _HiddenTagStack()
        self._open_inline, self._never_closed = {}, set()
        self._text = []
        self._link_text = []
        self._lead_in = ""
        self._link_depth = 0

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            attributes = markup["attributes"]
            if markup["closing"]:
                self._end(tag)
            elif tag:
                if self._unseen.tags and self._unseen.cannot_hold(tag):
                    self._unseen.close_all()
                if tag in _SKIPPED_TAG_END_PATTERNS and not self._unseen.is_drawing():
                    position = self._skip(html, tag, position, attributes.endswith("/"))
                elif not self._unseen.tags and tag not in _HIDDEN_TAGS:
                    self._start(tag, attributes)
                elif not attributes.endswith("/"):
                    self._unseen.open(tag)
        self._add_text(html[position:])
        self._end_block()

    def _skip(self, html: str, tag: str, start: int, is_self_closing: bool) -> int:
        """Return the position after a skipped element. A self-closing slash only applies if no end tag follows."""
        end_match = (
            None
            if tag in self._never_closed
            else _SKIPPED_TAG_END_PATTERNS[tag].search(html, start)
        )
        if not end_match:
            self._never_closed.add(tag)
            return (
                len(html)
                if tag in ("script", "style") and not is_self_closing
                else start
            )
        if tag == "title":
            self.title = self.title or _normalize_text(
                [html[start : end_match.start()]]
            )
        return end_match.end()

    def _add_text(self, text: str) -> None:
        if text and not self._unseen.tags and (self._text or not text.isspace()):
            self._text.append(text)
            if self._link_depth:
                self._link_text.append(text)

    def _end_block(self) -> None:
        if self._text and (text := _normalize_text(self._text)):
            self.blocks.append(
                Block(
                    text,
                    self._open[-1],
                    len(_normalize_text(self._link_text)),
                    self._lead_in,
                )
            )
        self._text, self._link_text, self._lead_in = [], [], ""

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS and not (self._text and tag in _CONTEXTUAL_INLINE_TAGS):
            self._end_block()
            while self.elements[self._open[-1]].tag in (
                "p",
                "head",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._pop()
            # Treat a custom element as a block container once it is found to contain blocks.
            for wrapper in self._open_inline.items():
                if "-" in wrapper[0]:
                    self._push(*wrapper)
            self._open_inline.clear()
            self._push(tag, attributes)
        else:
            if not attributes.endswith("/"):
                self._open_inline[tag] = attributes
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            if not self._text:
                self._lead_in = self._lead_in or tag

    def _end(self, tag: str) -> None:
        if self._unseen.tags:
            if self._unseen.close(tag) or not (
                self._open_tags[tag] or tag in self._open_inline
            ):
                return
            self._unseen.close_all()
        was_inline = self._open_inline.pop(tag, None) is not None
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag] and not was_inline:
            self._end_block()
            self._open_inline.clear()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _push(self, tag: str, attributes: str) -> None:
        self.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
