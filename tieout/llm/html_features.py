"""Extract features from each block's ancestors, text, and position relative to the headline and main text containers.

This module does not classify blocks. Its keyword lists and landmarks only define features, whose weights are learned.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from tieout.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tag, class, id and role names that commonly identify each page section.
_SECTION_KEYWORDS = {
    "content": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip tabs toc",
    "header": "banner brand hdr header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "button cta fieldset form label login newsletter search signup subscribe subscription",
    "comments": "cmt comment commentlist comments discussion feedback replies reply respond responses reviews thread",
    "meta": "author bio byline date dateline meta share sharing social tags",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}

# Common boilerplate terms in English, German, French and Spanish.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|ago|comments?|cookies?|copyright|log in|newsletter|posted|privacy|read more|related|"
    r"repl(?:y|ies)|responses|rights reserved|says|share|sign up|sponsored|subscribe|wrote|"
    r"anzeige|kommentare?|commentaires?|publicité|comentarios?|publicidad)\b"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""(?<![\w:-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

_SHORT_TEXT_CHARS = 200
_MIN_PROSE_CHARS = 60
_MAX_TREE_DISTANCE = 3


class _TreePath(NamedTuple):
    """The DOM path from a landmark to an element: levels up, levels down, and the tags and sections on the way down."""

    up: int
    down: int
    marks: frozenset[str]


def _extract_attribute_tokens(element: Element) -> list[str]:
    return [
        token.lower()
        for value in _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
        for token in _NAME_TOKEN_PATTERN.findall(value)
    ]


def _parts(element: Element, tokens: list[str]) -> frozenset[str]:
    sections = {
        _SECTION_BY_KEYWORD[token]
        for token in (element.tag, *tokens)
        if token in _SECTION_BY_KEYWORD
    }
    if element.attributes and _HIDDEN_PATTERN.search(element.attributes):
        sections.add("hidden")
    return frozenset(sections - {"content"} or sections)


def _routes(
    page: Page, landmark: int, markers: list[frozenset[str]]
) -> list[_TreePath]:
    """Return the path from ``landmark`` to every element. Shared ancestors, like a page-wide form, add no markers."""
    ancestor_distances = {landmark: 0}
    while landmark:
        landmark = page.elements[landmark].parent
        ancestor_distances[landmark] = len(ancestor_distances)
    paths = []
    for index, element in enumerate(page.elements):
        if index in ancestor_distances:
            paths.append(
                _TreePath(
                    min(ancestor_distances[index], _MAX_TREE_DISTANCE), 0, frozenset()
                )
            )
        else:
            up, down, parent_markers = paths[element.parent]
            paths.append(
                _TreePath(
                    up,
                    min(down + 1, _MAX_TREE_DISTANCE),
                    parent_markers | markers[index],
                )
            )
    return paths


def _get_container(page: Page, block: Block) -> int:
    element = page.elements[block.element]
    is_paragraph = element.tag == "p" or element.tag == "div" and not element.attributes
    return element.parent if is_paragraph else block.element


def _matches_title(page: Page, block: Block) -> bool:
    """Return whether the block's text is a substantial prefix of the page title, or makes up most of the title."""
    text_length = len(block.text)
    return (
        4 * text_length > len(page.title)
        and page.title.startswith(block.text)
        or (2 * text_length > len(page.title) and block.text in page.title)
    )


def _find_landmarks(
    page: Page, element_sections: list[frozenset[str]]
) -> tuple[int, int, int]:
    """Locate the likely headline block (-1 if none), the prose container after it, and the largest prose container."""
    boilerplate_depth = [0] * len(page.elements)
    for index, element in enumerate(page.elements):
        if element.tag not in ("", "html", "body", "main"):
            boilerplate_depth[index] = boilerplate_depth[element.parent] + bool(
                element_sections[index] - {"content", "header"}
            )

    def score_headline(index: int) -> tuple[int, int]:
        block = page.blocks[index]
        is_h1 = page.elements[block.element].tag == "h1"
        has_link = bool(block.link_chars)
        return (
            3 * _matches_title(page, block)
            + 2 * is_h1
            - boilerplate_depth[block.element]
            - has_link,
            -index,
        )

    headings = {
        index
        for index, block in enumerate(page.blocks)
        if page.elements[block.element].tag in HEADING_TAGS
    }
    headline = max(
        (index for index in headings if score_headline(index)[0] > 0),
        key=score_headline,
        default=-1,
    )

    prose_scores, lead_candidates = Counter(), []
    for index, block in enumerate(page.blocks):
        if index not in headings and 2 * block.link_chars < len(block.text):
            container = _get_container(page, block)
            penalty = boilerplate_depth[block.element]
            prose_scores[container] += len(block.text) / (1 + 20 * penalty)
            is_fragment = (
                len(block.text) < _MIN_PROSE_CHARS and block.text[-1] not in ".!?"
            )
            lead_candidates.append(
                (index < headline, penalty, is_fragment, index, container)
            )
    largest_container = max(prose_scores, key=prose_scores.get, default=0)
    return (
        headline,
        (
            min(lead_candidates)[-1]
            if lead_candidates and headline >= 0
            else largest_container
        ),
        largest_container,
    )


def _extract_text_features(block: Block, tag: str) -> list[str]:
    text = block.text
    length_bin = min(len(text).bit_length(), 9)
    link_density_bin = -(-3 * block.link_chars // len(text))
    ending = "stop" if text[-1] in '.!?…”"' else "colon" if text[-1] == ":" else "open"
    features = [
        f"size={length_bin}",
        f"links={link_density_bin}",
        f"links={link_density_bin},{tag}",
        f"ending={ending}",
        f"lead={block.lead_in}",
    ]
    if len(text) < _SHORT_TEXT_CHARS:
        features += ["furniture"] * bool(_BOILERPLATE_PATTERN.search(text.lower()))
        features += ["digits"] * any(map(str.isdigit, text))
    return features


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    element_tokens = [
        _extract_attribute_tokens(element) if element.attributes else []
        for element in page.elements
    ]
    element_sections = [
        _parts(element, tokens)
        for element, tokens in zip(page.elements, element_tokens)
    ]
    headline, lead_container, largest_container = _find_landmarks(
        page, element_sections
    )
    structural_tags = {
        "article",
        "blockquote",
        "div",
        "figure",
        "li",
        "section",
        "table",
    }
    markers = [
        sections | {element.tag} & structural_tags
        for element, sections in zip(page.elements, element_sections)
    ]
    lead_paths, largest_paths, root_paths = (
        _routes(page, landmark, markers)
        for landmark in (lead_container, largest_container, 0)
    )

    headline_levels_up = (
        lead_paths[page.blocks[headline].element].up if headline >= 0 else 0
    )

    block_features = []
    previous_parent = -1
    section = "none"
    for index, block in enumerate(page.blocks):
        element = page.elements[block.element]
        lead_path, largest_path = (
            lead_paths[block.element],
            largest_paths[block.element],
        )
        tag = "heading" if element.tag in HEADING_TAGS else element.tag
        position = (
            "none"
            if headline < 0
            else (
                "at" if index == headline else "before" if index < headline else "after"
            )
        )
        in_boilerplate = bool(lead_path.marks - structural_tags - {"content"})
        features = _extract_text_features(block, tag)
        if tag == "heading":
            section = (
                "furniture"
                if "furniture" in features and index != headline
                else "plain"
            )
        features += [
            f"tag={element.tag}",
            f"path={page.elements[element.parent].tag}>{tag}",
            f"named={bool(element_tokens[block.element])},{tag}",
            f"headline={position}",
            f"section={section}",
            f"sibling={element.parent == previous_parent}",
            f"from_lead={lead_path.up},{lead_path.down}",
            f"from_lead={min(lead_path.up, 1)},{lead_path.down},{tag},{in_boilerplate}",
            f"from_fullest={largest_path.up},{largest_path.down}",
            f"marked={in_boilerplate},{position}",
            f"marked={in_boilerplate},{tag}",
            f"with_headline={lead_path.up <= headline_levels_up},{in_boilerplate}",
            f"like_lead={page.elements[element.parent] == page.elements[lead_container]},{in_boilerplate}",
            *(f"within={marker}" for marker in sorted(lead_path.marks)),
            *(
                f"ancestor={marker}"
                for marker in sorted(root_paths[block.element].marks)
            ),
            *(f"name={token}" for token in element_tokens[block.element]),
        ]
        block_features.append(features)
        previous_parent = element.parent
    return block_features
