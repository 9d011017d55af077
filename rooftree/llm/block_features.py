"""Leaf-block features for the content extraction model: ancestor tags, text statistics and page context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from rooftree.llm.crf import binarize_features
from rooftree.llm.dom import Page
from rooftree.llm.ragged import RaggedArray

# HTML tags grouped by the role of the text they contain. The "furniture" group is page boilerplate.
_TAG_GROUPS = {
    "furniture": "aside dialog footer form menu nav",
    "article": "article",
    "main": "main",
    "header": "header",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dd dt",
    "quote": "blockquote pre",
    "cell": "td th",
    "figure": "figure",
    "small": "address label small time",
}
_GROUP_BITS = {group: 1 << index for index, group in enumerate(_TAG_GROUPS)}
_TAG_TO_BIT = {
    tag: _GROUP_BITS[group]
    for group, tags in _TAG_GROUPS.items()
    for tag in tags.split()
}
_CONTENT_MASK = _GROUP_BITS["article"] | _GROUP_BITS["main"]
_BOILERPLATE_MASK = _GROUP_BITS["furniture"] | _GROUP_BITS["header"]

# Keywords in class names, ids and roles that assign an element to one of the groups above.
_NAME_GROUPS = {
    "furniture": (
        "ad ads advert advertisement alert author banner breadcrumb breadcrumbs byline comment comments complementary"
        " consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr legal login menu meta modal"
        " nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply"
        " respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar"
        " widget"
    ),
    "header": "header masthead topbar",
    "main": "article content entry main post story",
}
_NAME_TO_BIT = {
    name: _GROUP_BITS[group]
    for group, names in _NAME_GROUPS.items()
    for name in names.split()
}

_NAME_ATTRIBUTES_RE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", re.IGNORECASE
)
_NAME_WORDS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""\shidden\b|aria-hidden=["']?true|display:\s*none""", re.IGNORECASE
)

# Binarization thresholds for each block metric.
_FEATURE_THRESHOLDS = {
    "n_chars": (10, 25, 50, 100, 200, 400),
    "linked_share": (0, 0.3, 0.6, 0.9),
    "ends_sentence": (0,),
    "has_copyright_sign": (0,),
    "is_headline": (0,),
    "before_headline": (0,),
    "in_headline_section": (0,),
    "container_share": (0, 0.05, 0.2, 0.5),
    "in_largest_container": (0,),
    "under_largest_container": (0,),
    "after_largest_container": (0,),
    "like_most_text": (0,),
    "container_is_repeated": (0,),
    "declared_content": (0,),
    "outside_declared_content": (0,),
    "in_marked_article": (0,),
    "outside_marked_article": (0,),
}


def flag_article_blocks(page: Page) -> list[bool]:
    """Flag the non-boilerplate blocks of the page's only ``article`` element that contains an ``h1``.

    If the page does not have exactly one such element, the markup is ambiguous and nothing is flagged.
    """
    return _flag_article_blocks(
        page, _compute_ancestor_groups(page, _count_non_link_chars(page))
    )


def extract_block_features(pages: Sequence[Page]) -> RaggedArray:
    """Return the sequence of binary block features for each page."""
    metrics = np.array(
        [row for page in pages for row in _compute_block_metrics(page)], float
    ).reshape(-1, 1 + len(_FEATURE_THRESHOLDS))
    ancestor_metrics = [
        (metrics[:, 0].astype(int) & bit, (0,)) for bit in _GROUP_BITS.values()
    ]
    features = binarize_features(
        [
            *ancestor_metrics,
            *zip(metrics.T[1:], _FEATURE_THRESHOLDS.values(), strict=True),
        ]
    )
    return RaggedArray.of_sizes(features, [len(page.blocks) for page in pages])


def _is_semantic_content(group_mask: int) -> bool:
    excluded_mask = (
        _GROUP_BITS["furniture"]
        if group_mask & _GROUP_BITS["h1"]
        else _BOILERPLATE_MASK
    )
    return bool(group_mask & _CONTENT_MASK) and not group_mask & excluded_mask


def _flag_article_blocks(page: Page, group_masks: list[int]) -> list[bool]:
    nearest_article = [0] * len(page.tags)
    for element, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        nearest_article[element] = (
            element if tag == "article" else nearest_article[parent]
        )
    block_articles = [
        (
            nearest_article[block.element]
            if _is_semantic_content(group_masks[block.element])
            else 0
        )
        for block in page.blocks
    ]
    articles_with_h1 = {
        article
        for article, block in zip(block_articles, page.blocks)
        if group_masks[block.element] & _GROUP_BITS["h1"]
    } - {0}
    return [articles_with_h1 == {article} for article in block_articles]


def _count_non_link_chars(page: Page) -> list[int]:
    """Count the characters outside links in each element's subtree."""
    totals = [0] * len(page.tags)
    for block in page.blocks:
        totals[block.element] += len(block.text) - block.n_linked
    for element in range(len(totals) - 1, 0, -1):
        totals[page.parents[element]] += totals[element]
    return totals


def _parse_attribute_groups(attributes: str) -> int:
    group_mask = _GROUP_BITS["furniture"] if _HIDDEN_RE.search(attributes) else 0
    for attribute_value in _NAME_ATTRIBUTES_RE.findall(attributes):
        for word in _NAME_WORDS_RE.findall(attribute_value):
            group_mask |= _NAME_TO_BIT.get(word.lower(), 0)
    return group_mask


def _compute_ancestor_groups(page: Page, non_link_chars: list[int]) -> list[int]:
    """Return a bitmask per element of the groups that it or any ancestor belongs to.

    An element enclosing a main heading is not boilerplate if it is an article or holds most of the text, even
    if its name mentions a sidebar. Otherwise a name like ``main-menu`` counts as boilerplate only.
    """
    heading_ancestors = {0}
    for element, tag in enumerate(page.tags):
        while tag in ("h1", "main", "body") and element not in heading_ancestors:
            heading_ancestors.add(element)
            element = page.parents[element]
    group_masks = [0] * len(page.tags)
    for element, (tag, attributes, parent) in enumerate(
        zip(page.tags, page.attributes, page.parents)
    ):
        attribute_mask = (
            _parse_attribute_groups(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        element_mask = _TAG_TO_BIT.get(tag, 0) | attribute_mask
        if element in heading_ancestors and (
            tag in ("article", "main")
            or 2 * non_link_chars[element] > non_link_chars[0]
        ):
            element_mask &= ~_BOILERPLATE_MASK
        elif element_mask & _BOILERPLATE_MASK:
            element_mask &= ~_CONTENT_MASK
        group_masks[element] = group_masks[parent] | element_mask
    return group_masks


def _find_headline_block(page: Page, group_masks: list[int]) -> int:
    """Return the index of the block most likely to be the article's title, or -1 if there is none."""

    def score_heading(index: int) -> tuple[bool, bool, int]:
        block = page.blocks[index]
        title_overlap = len(block.text) if block.text in page.title else 0
        return (
            2 * title_overlap > len(page.title),
            bool(group_masks[block.element] & _GROUP_BITS["h1"]),
            title_overlap,
        )

    headings = (
        index
        for index, block in enumerate(page.blocks)
        if group_masks[block.element] & (_GROUP_BITS["h1"] | _GROUP_BITS["heading"])
        and not group_masks[block.element] & _GROUP_BITS["furniture"]
    )
    best_index = max(headings, key=score_heading, default=-1)
    return best_index if best_index >= 0 and any(score_heading(best_index)) else -1


def _get_subtree(page: Page, root: int) -> set[int]:
    """Return an element and its descendants, which are stored contiguously after it."""
    subtree = {root}
    for element in range(root + 1, len(page.tags)):
        if page.parents[element] not in subtree:
            break
        subtree.add(element)
    return subtree


def _compute_block_metrics(page: Page) -> list[tuple]:
    """Return each block's ancestor group bitmask, followed by its metrics in ``_FEATURE_THRESHOLDS`` order.

    A block's container is the parent of its box (its nearest block-level element). Link text and boilerplate
    do not count towards a container's size.
    """
    if not page.blocks:
        return []
    non_link_chars = _count_non_link_chars(page)
    group_masks = _compute_ancestor_groups(page, non_link_chars)
    boxes = [page.boxes[block.element] for block in page.blocks]
    containers = [page.parents[box] for box in boxes]
    markup_signatures = [
        (page.tags[box], page.attributes[box], page.attributes[page.parents[box]])
        for box in boxes
    ]
    content_flags = [
        _is_semantic_content(group_masks[block.element]) for block in page.blocks
    ]
    article_flags = _flag_article_blocks(page, group_masks)
    has_semantic_content = any(content_flags)
    has_article = any(article_flags)

    chars_by_container = dict.fromkeys(containers, 0)
    chars_by_signature = dict.fromkeys(markup_signatures, 0)
    for block, container, signature in zip(page.blocks, containers, markup_signatures):
        if not group_masks[block.element] & _BOILERPLATE_MASK:
            chars_by_container[container] += len(block.text) - block.n_linked
            chars_by_signature[signature] += len(block.text) - block.n_linked
    n_content_chars = max(sum(chars_by_container.values()), 1)
    largest_container = max(chars_by_container, key=chars_by_container.get)
    dominant_signature = max(chars_by_signature, key=chars_by_signature.get)
    largest_subtree = _get_subtree(page, largest_container)
    sibling_counts = Counter(
        (page.parents[container], page.attributes[container])
        for container in chars_by_container
    )

    headline_index = _find_headline_block(page, group_masks)
    section = boxes[headline_index]
    while (
        section
        and non_link_chars[section] - non_link_chars[boxes[headline_index]]
        < n_content_chars / 5
    ):
        section = page.parents[section]
    section_subtree = (
        _get_subtree(page, section) if headline_index >= 0 else largest_subtree
    )

    return [
        (
            group_masks[block.element],
            len(block.text),
            block.n_linked / len(block.text),
            block.text[-1] in '.!?"”。',
            "©" in block.text,
            index == headline_index,
            index < headline_index,
            box in section_subtree,
            chars_by_container[container] / n_content_chars,
            container == largest_container,
            box in largest_subtree,
            box > largest_container and box not in largest_subtree,
            markup_signatures[index] == dominant_signature,
            bool(page.attributes[container])
            and sibling_counts[page.parents[container], page.attributes[container]] > 1,
            content_flags[index],
            has_semantic_content and not content_flags[index],
            article_flags[index],
            has_article and not article_flags[index],
        )
        for index, (block, box, container) in enumerate(
            zip(page.blocks, boxes, containers)
        )
    ]
