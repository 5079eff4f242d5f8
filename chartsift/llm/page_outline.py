"""Infer boilerplate from position and structure on pages whose markup declares no article.

The heading that matches the page title marks the start of the article. For similar heuristics, see
Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (WSDM 2010).
Dropping an article is worse than keeping a notice, so each rule matches only small or repeated containers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

from chartsift.llm.dom import CONTAINERS, HEADINGS, Node

# Maximum number of non-link characters in a notice, site header or sidebar widget.
_BOX_CHARS = 400
# A heading with more nodes than this is assumed to be unclosed and to contain more than a title.
_HEADING_NODES = 32
_COPYRIGHT = re.compile(r"\s*+(?:©|copyright\s*+(?:©|\(c\)|\d{4}))", re.IGNORECASE)


def build_subtree_sum(values: Iterable[int]) -> Callable[[Node], int]:
    """Return a function that sums the per-node ``values`` over any subtree in constant time."""
    prefix_sums = [0, *accumulate(values)]
    return lambda node: prefix_sums[node.end] - prefix_sums[node.place]


class Outline:
    """An index of the page text not already flagged as boilerplate, and its ``headline``, if one is found."""

    def __init__(
        self, nodes: list[Node], boilerplate_mask: list[bool], title: str
    ) -> None:
        self._nodes = nodes
        self._in_link = [False]
        self._in_heading = [False]
        for node in nodes[1:]:
            self._in_link.append(
                self._in_link[node.parent.place]
                or node.tag == "a"
                and "href" in node.attributes
            )
            self._in_heading.append(
                self._in_heading[node.parent.place] or node.tag in HEADINGS
            )
        text_lengths = [
            0 if is_boilerplate else len(node.text.strip())
            for node, is_boilerplate in zip(nodes, boilerplate_mask)
        ]
        self._runs = [index for index, length in enumerate(text_lengths) if length]
        self._chars = build_subtree_sum(text_lengths)
        self._paragraphs = build_subtree_sum(node.tag == "p" for node in nodes)
        node_features = zip(text_lengths, self._in_link, self._in_heading)
        self._prose = build_subtree_sum(
            0 if in_link or in_heading else length
            for length, in_link, in_heading in node_features
        )
        self._boxes = [
            node for node in nodes[1:] if node.tag in CONTAINERS and self._chars(node)
        ]
        self.headline = self._find_headline(" ".join(title.casefold().split()))

    def _find_headline(self, title: str) -> Node | None:
        """Return the first ``h1`` or ``h2`` that makes up most of the title. The rest is usually the site name."""
        for node in self._nodes:
            if (
                node.tag in ("h1", "h2")
                and self._chars(node)
                and node.end - node.place <= _HEADING_NODES
            ):
                text = " ".join(
                    "".join(
                        descendant.text
                        for descendant in self._nodes[node.place : node.end]
                    )
                    .casefold()
                    .split()
                )
                if 2 * len(text) > len(title) and text in title:
                    return node
        return None

    def _first_run(self, container: Node) -> int:
        return self._runs[bisect_left(self._runs, container.place)]

    def _last_run(self, container: Node) -> int:
        return self._runs[bisect_left(self._runs, container.end) - 1]

    def _is_small(self, container: Node) -> bool:
        return self._paragraphs(container) <= 1 and self._prose(container) <= _BOX_CHARS

    def _beyond_article(self, section: Node) -> Iterator[Node]:
        """Yield boilerplate containers that follow the article section.

        Matches similar siblings that each start with a link (comments and teasers), and small
        containers that start with a heading and end with a link.
        """
        trailing_containers = [
            container for container in self._boxes if container.place >= section.end
        ]
        candidates = [
            container
            for container in trailing_containers
            if container.tag in ("article", "div")
            and self._in_link[self._first_run(container)]
        ]
        signatures = [
            (container.parent, container.tag, container.attributes.get("class"))
            for container in candidates
        ]
        signature_counts = Counter(signatures)
        yield from (
            container
            for container, signature in zip(candidates, signatures)
            if signature_counts[signature] > 1
        )
        for container in filter(self._is_small, trailing_containers):
            if (
                self._in_heading[self._first_run(container)]
                and self._in_link[self._last_run(container)]
            ):
                yield container

    def furniture(self) -> Iterator[Node]:
        """Yield copyright notices, small containers before the headline, and boilerplate after the article section.

        The article section is the headline's nearest ancestor that contains prose following it.
        """
        small_containers = list(filter(self._is_small, self._boxes))
        yield from (
            container
            for container in small_containers
            if _COPYRIGHT.match(self._nodes[self._first_run(container)].text)
        )
        if not self.headline:
            return
        following_nodes = (
            self._nodes[index] for index in self._runs if index >= self.headline.end
        )
        if first_prose_node := next(filter(self._prose, following_nodes), None):
            section = next(
                node
                for node in self.headline.path()
                if node.end > first_prose_node.place
            )
            yield from (
                container
                for container in small_containers
                if container.end <= self.headline.place
            )
            yield from self._beyond_article(section)
