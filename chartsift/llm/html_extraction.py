"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). Article content
has many characters per tag and little link text. The *core* is the node with the largest sum of
child densities, and the page's *threshold* is the minimum density on the path from the core to the
body. Dense siblings of the core are included, and link lists are dropped unless they contain
a paragraph above the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from chartsift.llm.dom import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    Node,
    decode_page,
    page_title,
    parse_page,
)
from chartsift.llm.frames import limit_arrow_batch_size, restore_columns, set_aside
from chartsift.llm.page_furniture import Layout, detect_layout
from chartsift.operators.shaping import with_columns_no_inline

# A sibling with no other relation to the core must reach this fraction of the core's density sum.
_NEIGHBOUR_SHARE = 1 / 3
# Link text ratio at which a block counts as mostly links. Higher for paragraphs, since prose can be link-heavy.
_LINK_SHARE, _PARAGRAPH_LINK_SHARE = 0.75, 0.9

_EXTRACTION_RESULT_TYPE = pa.struct(
    {
        "main_text": pa.string(),
        "n_blocks": pa.int64(),
        "density_sum": pa.float64(),
        "threshold": pa.float64(),
    }
)


class Densities(NamedTuple):
    """Per-node boilerplate and link flags, link and headline counts, text density, and sum of child densities."""

    furniture: np.ndarray
    mostly_links: np.ndarray
    links: np.ndarray
    headlines: np.ndarray
    own: np.ndarray
    sums: np.ndarray


def measure_densities(nodes: list[Node], is_boilerplate: list[bool]) -> Densities:
    """Compute each node's composite text density. Boilerplate scores zero and counts as link text in its ancestors."""
    ends = np.array([node.end for node in nodes])
    is_boilerplate = np.array(is_boilerplate)

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0.0, np.cumsum(values))
        return prefix_sums[ends] - prefix_sums[:-1]

    is_tag = np.array([bool(node.tag) for node in nodes])
    is_link = np.array(
        [node.tag == "a" and "href" in node.attributes for node in nodes]
    )
    in_link = (
        np.cumsum(is_link - np.bincount(ends[is_link], minlength=len(nodes) + 1)[:-1])
        > 0
    )
    lengths = np.array([len(" ".join(node.text.split())) for node in nodes])
    chars = sum_subtrees(lengths)
    link_chars = sum_subtrees(lengths * (in_link | is_boilerplate))
    links = sum_subtrees(is_link)

    c, t, lc, lt, non_link_chars = np.maximum(
        [chars, sum_subtrees(is_tag) - is_tag, link_chars, links, chars - link_chars], 1
    )
    log_base = np.log(c / non_link_chars * lc + lc[0] / c[0] * c + np.e)
    density = np.where(
        is_boilerplate,
        0,
        chars / t * np.log(np.maximum(c / lc * t / lt, 1)) / np.log(log_base),
    )
    density_sums = np.bincount(
        [0, *(node.parent.place for node in nodes[1:])],
        np.append(0, density[1:]),
        len(nodes),
    )

    content_lengths = lengths * ~is_boilerplate
    min_link_ratio = np.where(
        [node.tag == "p" for node in nodes], _PARAGRAPH_LINK_SHARE, _LINK_SHARE
    )
    mostly_links = sum_subtrees(
        content_lengths * in_link
    ) >= min_link_ratio * sum_subtrees(content_lengths)
    headlines = sum_subtrees(~is_boilerplate & [node.tag == "h1" for node in nodes])
    return Densities(
        is_boilerplate,
        mostly_links,
        sum_subtrees(is_link & ~is_boilerplate),
        headlines,
        density,
        density_sums,
    )


def _find_content_siblings(
    node: Node,
    siblings: list[Node],
    densities: Densities,
    threshold: float,
    min_score: float,
) -> list[Node]:
    """Return the siblings that belong with a selected node: its title, unwrapped paragraphs and similar elements."""

    def score(sibling: Node) -> float:
        density = densities.own[sibling.place]
        return (
            max(density, densities.sums[sibling.place]) if density >= threshold else 0.0
        )

    def get_signature(element: Node) -> tuple[str, str]:
        return element.tag, element.attributes.get("class", "")

    preceding = (
        []
        if densities.headlines[node.place]
        else [sibling for sibling in siblings if sibling.place < node.place]
    )
    titles = [
        sibling
        for sibling in preceding
        if sibling.tag in HEADINGS or densities.headlines[sibling.place]
    ][-1:]
    if node.tag == "article":
        return titles if node.parent.parent else []
    unwrapped = [
        sibling
        for sibling in siblings
        if sibling.tag not in CONTAINERS or sibling.tag == "table" != node.tag
    ]
    if not (titles and node.parent.parent or sum(map(score, unwrapped)) >= min_score):
        unwrapped = []
    similar = [
        sibling for sibling in siblings if get_signature(sibling) == get_signature(node)
    ]
    if node.tag == "section" or get_signature(node)[1]:
        return titles + unwrapped + (similar if any(map(score, similar)) else [])
    return (
        titles
        + unwrapped
        + [sibling for sibling in similar if score(sibling) >= min_score]
    )


def _select_article_nodes(
    core: Node, densities: Densities, threshold: float
) -> list[Node]:
    """Select the core's container, then walk up the tree adding content siblings until a level has only unrelated ones."""
    containers = [node for node in core.path() if node.tag in CONTAINERS]
    node = next((node for node in containers if node.tag == "article"), containers[0])
    selected = [node]
    min_score = _NEIGHBOUR_SHARE * densities.sums[core.place]
    while node.parent:
        siblings = [
            child
            for child in node.parent.children
            if child is not node and not densities.furniture[child.place]
        ]
        content_siblings = _find_content_siblings(
            node, siblings, densities, threshold, min_score
        )
        selected += content_siblings
        if (
            node.tag == "article"
            or not content_siblings
            and any(densities.own[sibling.place] for sibling in siblings)
        ):
            break
        node = node.parent
    return sorted(set(selected), key=lambda element: element.place)


def _runs(
    nodes: list[Node], roots: list[Node], densities: Densities, threshold: float
) -> Iterator[Node]:
    """Yield the text nodes under ``roots``, skipping boilerplate and link lists."""
    is_block = np.array(
        [node.tag in BLOCKS and node.tag not in HEADINGS for node in nodes]
    )
    prose_prefix_counts = np.append(
        0, np.cumsum(is_block & ~densities.mostly_links & (densities.own > threshold))
    )
    is_link_list = (
        is_block
        & densities.mostly_links
        & (densities.links > [node.tag != "div" for node in nodes])
    )
    for root in roots:
        i = root.place
        while i < root.end:
            node = nodes[i]
            is_excluded = (
                densities.furniture[i]
                or is_link_list[i]
                and prose_prefix_counts[node.end] == prose_prefix_counts[i]
            )
            if node.text and not is_excluded:
                yield node
            i = node.end if is_excluded else i + 1


def extract_page(page: str, trust_markup: bool = True) -> tuple[str, int, float, float]:
    """Return a page's main text, block count, core density sum and density threshold."""
    nodes = parse_page(page.removeprefix("\ufeff"))
    layout = (
        detect_layout(nodes, page_title(page))
        if trust_markup
        else Layout([False] * len(nodes), nodes[:1])
    )
    densities = measure_densities(nodes, layout.furniture)
    search_mask = np.zeros(len(nodes), bool)
    max_end = 0
    for landmark in layout.landmarks:
        search_mask[max(landmark.place, max_end) : landmark.end], max_end = True, max(
            landmark.end, max_end
        )
    core = nodes[np.where(search_mask, densities.sums, -1).argmax()]
    threshold = min(densities.own[node.place] for node in core.path())
    text_nodes = _runs(
        nodes, _select_article_nodes(core, densities, threshold), densities, threshold
    )
    block_words = (
        "".join(node.text for node in block).split()
        for _, block in groupby(text_nodes, lambda node: node.block)
    )
    blocks = [" ".join(words) for words in block_words if words]
    return (
        "\n".join(blocks),
        len(blocks),
        float(densities.sums[core.place]),
        float(threshold),
    )


def extract_main_text(
    pages: DataFrame, *, trust_markup: bool = True, html: str = "html"
) -> DataFrame:
    """Add each page's ``main_text`` and ``n_blocks``, plus the ``density_sum`` and ``threshold`` used to extract it.

    The text has one line per block, in document order; a line break also ends a block. Character
    references are decoded and Unicode whitespace is collapsed to single spaces. With ``trust_markup``,
    boilerplate identified by tags, roles and class names counts as link text and is removed,
    as is anything ``page_outline`` detects on a page without article markup, and the core must be
    inside the main landmark if there is one. Otherwise, extraction uses text density only.
    Ties for the core go to the first node. The ``html`` column may also contain raw crawled
    bytes; see ``dom.decode_page`` for how they are decoded.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML never raises.
    Pages are parsed in full regardless of length or depth. Rows are processed independently, with no shuffle.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        decoded = (decode_page(page.as_py() or b"") for page in batch)
        return pa.array(
            [extract_page(page, trust_markup) for page in decoded],
            _EXTRACTION_RESULT_TYPE,
        )

    limit_arrow_batch_size(pages.sparkSession)
    result_col = arrow_udf(extract_batch, from_arrow_type(_EXTRACTION_RESULT_TYPE))(
        col("html").cast("binary")
    )
    extracted = with_columns_no_inline(set_aside(pages, html=html), found=result_col)
    return restore_columns(
        extracted,
        pages,
        **{field.name: col("found")[field.name] for field in _EXTRACTION_RESULT_TYPE},
    )
