"""Parse HTML, including malformed HTML, into a tree of block elements with text block leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they render. All other elements are treated as block-level.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math mi mn "
    "mo nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element with its class, id and role in `names`, or a `text` block with no tag."""

    parent: int
    tag: str = ""
    names: str = ""
    text: str = ""
    link_share: float = 0.0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    unseen: bool


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order (parents first). Node 0 is the root, with parent -1.

    Scripts, styles, controls and hidden elements are skipped. Within a block, character references
    are decoded and whitespace is collapsed. One `<br>` becomes a space; two in a row end the block.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing and tag != "br":
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag and tag not in _VOID_TAGS:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "html")]
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if raw and not self._open[-1].unseen:
            text = (
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = self._linked / len(text)
            self.nodes.append(
                Node(self._open[-1].node, text=text, link_share=link_density)
            )
        self._parts, self._linked, self._after_break = [], 0, False

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
            return
        if tag == "br":
            self.add_text(" ")
            self._after_break = True
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if _is_block(tag):
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.nodes[self._open[-1].node].tag
            ) == "p" or open_tag in to_close:
                if self._open[-1].unseen and self._open[-1].tag != open_tag:
                    break
                self.close(open_tag)
        _, node, in_link, hidden = self._open[-1]
        if _is_block(tag) and not hidden:
            self.end_block()
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            self.nodes.append(Node(node, tag, names.strip()))
            node = len(self.nodes) - 1
        elif raw_attrs.endswith("/") and tag != "a":
            return
        in_link |= tag == "a" and "href" in attrs
        self._open.append(
            _OpenElement(tag, node, in_link, hidden or _is_hidden(tag, attrs))
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            if tag in _INLINE_TAGS and _is_block(self._open[depth].tag):
                return
            depth -= 1
        if self._open[depth - 1].node != self._open[-1].node:
            self.end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _INVISIBLE_STYLE.search(attrs.get("style", "")) is not None
    )
