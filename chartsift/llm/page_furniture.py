"""Detect boilerplate from a page's markup.

Notices and reader comments are prose, so text density cannot distinguish them from the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from chartsift.llm.dom import CONTAINERS, HEADINGS, Node
from chartsift.llm.page_outline import Outline, build_subtree_sum

# Tags, ARIA roles, and common class and id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comentario "
    "comentarios comment commentaire commentaires commentlist comments consent cookie cookies copyright disqus footer "
    "gdpr kommentar kommentare masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo publicidad publicite related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar werbung".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the page's state or topic, not the element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|responses|leave a reply|commentaires?|kommentare?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)


class Layout(NamedTuple):
    """Per-node boilerplate flags (``furniture``) and the ``landmarks``, one of which contains the article."""

    furniture: list[bool]
    landmarks: list[Node]


def _is_marked_boilerplate(node: Node, ancestor_tags: frozenset[str]) -> bool:
    attributes = node.attributes
    # Treat a nested article as a comment on the outer one.
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.tag == "article"
        and "article" in ancestor_tags
    ):
        return True
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN.search(attributes.get("style", ""))
    ):
        return True
    # Skip headings, whose ids are generated from their text.
    names = (
        ""
        if node.tag in HEADINGS
        else _STATE_CLASS.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
    )
    if node.tag in CONTAINERS:
        names += f" {attributes.get('itemprop', '')}"
        # Require an exact match, since a longer label may just describe part of the article.
        if attributes.get("aria-label", "").lower() in _BOILERPLATE_WORDS:
            return True
    words = {word.lower() for word in _WORD.findall(names)}
    is_page_header = (
        "header" in (node.tag, *words)
        and not ancestor_tags
        and words.isdisjoint(("article", "entry", "post"))
    )
    return is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)


def _heading_text(node: Node | None) -> str:
    return (
        "".join(child.text for child in node.children)
        if node and node.tag in HEADINGS
        else ""
    )


def _starts_comment_section(node: Node) -> bool:
    first_child = next(
        (child for child in node.children if child.tag or child.text.strip()), None
    )
    return _COMMENTS_HEADING.fullmatch(_heading_text(first_child)) is not None


def _find_unwrapped_comments(nodes: list[Node]) -> Iterator[Node]:
    """Yield the nodes of comment sections that have no wrapper element.

    A section runs from its heading to the next sibling heading of equal or higher rank. An ``h1`` never
    starts one, nor does a bare "Responses", which articles also use as a section title.
    """
    for parent in {node.parent for node in nodes if node.tag in HEADINGS}:
        comment_heading_tag = None
        for node in parent.children:
            if node.tag in HEADINGS and node.tag <= (comment_heading_tag or node.tag):
                title = _heading_text(node).strip().lower()
                starts_comments = (
                    node.tag != "h1"
                    and title != "responses"
                    and _COMMENTS_HEADING.fullmatch(title)
                )
                comment_heading_tag = node.tag if starts_comments else None
            if comment_heading_tag:
                yield node


def detect_layout(nodes: list[Node], title: str = "") -> Layout:
    """Detect the main landmarks and boilerplate: menus, headers, footers, sidebars, notices, ads, forms and comments.

    An element that wraps the article is not flagged, regardless of its tag or attributes. A wrapper
    contains either the main landmark, or a headline and most of the page's text. Some sites wrap
    everything in a form. If the markup declares no article, ``Outline`` uses the page ``title`` to
    infer additional boilerplate.
    """
    count_chars = build_subtree_sum(len(node.text.strip()) for node in nodes)
    count_headlines, count_paragraphs = (
        build_subtree_sum([node.tag == tag for node in nodes]) for tag in ("h1", "p")
    )

    def is_landmark(node: Node) -> bool:
        is_marked_main = (
            "main" in (node.tag, node.attributes.get("role"))
            or node.attributes.get("itemprop") == "articleBody"
        )
        return is_marked_main or node.tag == "article" and count_headlines(node) > 0

    count_landmarks = build_subtree_sum(map(is_landmark, nodes))

    def is_article_wrapper(node: Node) -> bool:
        has_most_text = (
            2 * count_chars(node) > count_chars(nodes[0]) and count_paragraphs(node) > 1
        )
        return (
            count_landmarks(node) > 0
            or has_most_text
            and (node.tag == "form" or count_headlines(node) > 0)
        )

    boilerplate_mask = [False]
    context_tags = [frozenset()]
    comment_nodes = set(_find_unwrapped_comments(nodes))
    for node in nodes[1:]:
        ancestor_tags = context_tags[node.parent.place]
        context_tags.append(
            ancestor_tags | {node.tag}
            if node.tag in ("article", "code", "main", "pre")
            else ancestor_tags
        )
        # Skip code blocks, where syntax highlighting uses classes such as "comment".
        is_eligible = bool(node.tag) and context_tags[-1].isdisjoint(("code", "pre"))
        is_marked = (
            node in comment_nodes
            or is_eligible
            and (
                _is_marked_boilerplate(node, ancestor_tags)
                or _starts_comment_section(node)
            )
        )
        boilerplate_mask.append(
            boilerplate_mask[node.parent.place]
            or is_marked
            and not is_article_wrapper(node)
        )
    landmarks = [node for node in nodes if is_landmark(node) and count_chars(node)]
    if articles := [node for node in landmarks if node.tag == "article"]:
        return Layout(boilerplate_mask, articles)
    inferred_boilerplate = {
        node
        for node in Outline(nodes, boilerplate_mask, title).furniture()
        if not is_article_wrapper(node)
    }
    for node in nodes[1:]:
        boilerplate_mask[node.place] |= (
            boilerplate_mask[node.parent.place] or node in inferred_boilerplate
        )
    return Layout(boilerplate_mask, landmarks or nodes[:1])
