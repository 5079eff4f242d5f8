"""Parse HTML into a list of nodes in document order. Accepts any input, in linear time and without recursion."""

from __future__ import annotations

import codecs
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
# Python rejects very long integer strings. Eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
# The legacy encodings that pages still declare.
_DECLARED_CHARSET = re.compile(
    rb"""<meta[^<>]*?charset\s*=\s*["']?\s*
        (latin1|iso-8859-(?:1[013-6]|[1-9])|windows-125[0-8]|koi8-[ru]|shift_jis|euc-(?:jp|kr)|gb(?:k|2312)|big5)\b""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is the slice ``place:end`` of the node list.

    Text nodes with no block boundary between them share the same ``block`` number.
    """

    tag: str
    parent: Node | None
    place: int
    end: int
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    block: int = 0
    children: list[Node] = field(default_factory=list)

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def decode_page(content: bytes) -> str:
    """Decode a page as UTF-16 if it has a UTF-16 BOM, as UTF-8 if valid, or else with its declared charset.

    As in browsers, Latin-1 is treated as Windows-1252. Undecodable bytes are replaced with U+FFFD.
    """
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    try:
        return content.decode()
    except UnicodeDecodeError:
        declared = _DECLARED_CHARSET.search(content)
        charset = declared[1].decode().lower() if declared else "utf-8"
        return content.decode(
            "windows-1252" if charset in ("latin1", "iso-8859-1") else charset,
            "replace",
        )


def page_title(page: str) -> str:
    """Return the text of the first title element, or an empty string if there is none."""
    match = _TITLE.search(page)
    return _unescape(match[1]) if match else ""


def _unescape(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _tokenise(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) per tag, skipping raw text elements such as scripts."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        is_end = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        if tag in _RAW_END and not is_end and not attributes.endswith("/"):
            pos = _RAW_END[tag].search(page, pos).end()
        yield text, is_end, (
            "" if tag in _RAW_END or tag in ("html", "head", "body") else tag
        ), attributes
    yield page[pos:], False, "", ""


def parse_page(page: str) -> list[Node]:
    """Return the body and its descendants, with character references decoded. Unmatched end tags are ignored."""
    nodes, block = [Node("body", None, 0, 1)], 0
    stack, depths = nodes[:], defaultdict(lambda: [0])

    def add_node(tag: str, **content) -> Node:
        node = Node(tag, stack[-1], len(nodes), len(nodes) + 1, block=block, **content)
        stack[-1].children.append(node)
        nodes.append(node)
        return node

    def close_elements(tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        depth = max(depths[tag][-1] for tag in tags)
        if all(depth > depths[tag][-1] for tag in scope_tags):
            while len(stack) > depth:
                stack[-1].end = len(nodes)
                depths[stack.pop().tag].pop()

    for text, is_end, tag, raw_attributes in _tokenise(page):
        if text:
            add_node("", text=_unescape(text))
        block += tag in BLOCKS
        if tag and is_end:
            close_elements(
                tuple(HEADINGS) if tag in HEADINGS else (tag,),
                ("body",) if tag == "table" else ("table",),
            )
        elif tag:
            if tag in BLOCKS and tag != "br":
                close_elements(("p",), ("td", "th", "button", "template"))
            if tag in _IMPLIED_END_TAGS:
                close_elements(*_IMPLIED_END_TAGS[tag])
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            node = add_node(tag, attributes=attributes)
            if tag not in _VOID_TAGS and not (
                raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))
            ):
                depths[tag].append(len(stack))
                stack.append(node)
    for node in stack:
        node.end = len(nodes)
    return nodes
