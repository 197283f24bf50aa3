"""Parse an HTML page into a simplified tree of layout elements, with text runs as leaves.

A text run is a sequence of adjacent text blocks. Elements that the markup identifies as boilerplate
are removed here, because ads and comments vary between pages just as article content does.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import TypeVar

TEXT_TAG = "#text"

_Tree = TypeVar("_Tree")

# Deeper elements are flattened, which preserves all text and bounds the cost of tree alignment.
_MAX_DEPTH = 64


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by how they are rendered. All other tags are treated as inline.
LAYOUT_TAGS = _to_name_set(
    "html body main article section div center form table tbody tr td"
)
_PROSE_TAGS = _to_name_set(
    "p h2 h3 h4 h5 h6 li dt dd blockquote pre figure figcaption caption summary"
)
_BOILERPLATE_TAGS = _to_name_set("nav menu header footer aside dialog")
_OTHER_BLOCK_TAGS = _to_name_set(
    "h1 hgroup ul ol dl thead tfoot th address details fieldset"
)
_BLOCK_TAGS = LAYOUT_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _to_name_set(
    "title script style template noscript iframe object svg canvas audio video "
    "button select textarea"
)

# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _to_name_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "header masthead banner footer contentinfo sidebar complementary widget related "
    "notice alert cookie cookies consent popup modal dialog newsletter subscribe share social "
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments disqus reply replies"
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAME_PATTERN = re.compile(r"(?<![^\W_])[A-Za-z]+(?=\d*(?![^\W_]))")
_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An HTML element, or a run of text ``blocks`` if the tag is :data:`TEXT_TAG`.

    Character counts include descendants. ``is_furniture`` flags boilerplate. ``is_anchored`` is
    true if the node is or contains ``<main>``, or an ``<article>`` with a headline.
    """

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    is_furniture: bool = False
    has_headline: bool = False
    is_anchored: bool = False

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def measure(self) -> None:
        """Recompute this element's character counts and flags from its children."""
        self.chars = sum(child.chars for child in self.children)
        self.link_chars = sum(child.link_chars for child in self.children)
        self.has_headline = self.tag == "h1" or any(
            c.has_headline for c in self.children
        )
        is_content_root = self.tag == "main" or (
            self.tag == "article" and self.has_headline
        )
        self.is_anchored = is_content_root or any(
            child.is_anchored for child in self.children
        )


def parse_page(html: str) -> Node:
    """Parse HTML into a tree with boilerplate removed, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    root = builder.finish()
    _prune_boilerplate(root, root.chars)
    return root


def shape_of(tree: Node) -> str:
    """Serialise a tree's shape (its tags, names and nesting) as JSON."""

    def to_nested_list(node: Node) -> list:
        return [node.tag, sorted(node.names), *map(to_nested_list, node.children)]

    return json.dumps(to_nested_list(tree))


def build_tree_from_shape(shape: str, node_cls: type[_Tree]) -> _Tree:
    """Deserialise a JSON shape into a tree of ``node_cls`` nodes with no text."""

    def build(nested: list) -> _Tree:
        return node_cls(
            nested[0], frozenset(nested[1]), [build(child) for child in nested[2:]]
        )

    return build(json.loads(shape))


def runs_of(page: Node) -> list[tuple[list[str], int]]:
    """Return the ``blocks`` and ``link_chars`` of each text run, in document order."""
    return [
        (node.blocks, node.link_chars) for node in page.walk() if node.tag == TEXT_TAG
    ]


def restore_page(shape: str, runs: Sequence[tuple[list[str], int]]) -> Node:
    """Rebuild a page tree from its shape and text runs."""
    page = build_tree_from_shape(shape, Node)
    reversed_runs = reversed(runs)
    for node in reversed(list(page.walk())):
        if node.tag == TEXT_TAG:
            node.blocks, node.link_chars = next(reversed_runs)
            node.chars = sum(map(len, node.blocks))
        else:
            node.measure()
    return page


@dataclass(frozen=True)
class _OpenElement:
    """A parser stack entry: an open element and the node that receives its content."""

    tag: str
    block_tag: str
    node: Node
    depth: int
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._stack = [_OpenElement("", "", Node("html"), 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0

    def finish(self) -> Node:
        # If the input is truncated inside a tag or comment, don't flush the fragment as text.
        if not _MARKUP_PATTERN.match(self.rawdata):
            self.close()
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        self._stack[0].node.measure()
        return self._stack[0].node

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "hr") and not any(
            self._open_tags[t] for t in _IGNORED_TAGS
        ):
            while self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._stack[-1].block_tag)
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._stack[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._text.append(data)
            self._link_chars += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; older parsers reject unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = frozenset(
            map(
                str.lower,
                _WORD_PATTERN.findall(" ".join(_NAME_PATTERN.findall(attr_text))),
            )
        )
        boilerplate_hints = (names & _BOILERPLATE_KEYWORDS) | (
            {tag} & {"form", *_BOILERPLATE_TAGS}
        )
        if self._open_tags["article"] or self._open_tags["main"]:
            boilerplate_hints -= {"header"}
        is_boilerplate = bool(boilerplate_hints) and tag not in ("html", "body")
        is_in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_ignored = (
            parent.is_unseen
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (is_boilerplate and tag not in _BLOCK_TAGS and not is_in_code)
        )
        node, depth = parent.node, parent.depth
        if (
            tag in _BLOCK_TAGS
            and (tag not in _PROSE_TAGS or is_boilerplate)
            and not is_ignored
        ):
            if depth < _MAX_DEPTH:
                node = Node(tag, names, is_furniture=is_boilerplate)
                depth = depth + 1
                parent.node.children.append(node)
            else:
                is_ignored = is_boilerplate
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self._stack.append(_OpenElement(tag, block_tag, node, depth, is_ignored))
        self._open_tags[tag] += 1

    def _pop(self) -> None:
        if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].is_unseen:
            self._end_block()
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if element.node is not self._stack[-1].node:
            element.node.measure()

    def _end_block(self) -> None:
        if block := " ".join("".join(self._text).split()):
            link_chars = min(self._link_chars, len(block))
            run = Node(
                TEXT_TAG, blocks=[block], chars=len(block), link_chars=link_chars
            )
            self._stack[-1].node.children.append(run)
        self._text, self._link_chars = [], 0


def _prune_boilerplate(element: Node, page_chars: int) -> None:
    """Remove boilerplate and empty elements in place, and merge adjacent text runs."""
    content_children = []
    for child in element.children:
        if child.is_furniture and not _is_article_container(child, page_chars):
            continue
        if child.tag != TEXT_TAG:
            _prune_boilerplate(child, page_chars)
        if child.chars:
            content_children.append(child)
    element.children = _merge_adjacent_runs(content_children)
    element.measure()


def _is_article_container(element: Node, page_chars: int) -> bool:
    """Return whether suspected boilerplate (e.g. a form or ``has-sidebar``) wraps the article."""
    has_main_content = element.has_headline and 2 * element.chars > page_chars
    return element.tag not in _BOILERPLATE_TAGS and (
        element.is_anchored or has_main_content
    )


def _merge_adjacent_runs(nodes: list[Node]) -> list[Node]:
    merged: list[Node] = []
    for node in nodes:
        if merged and merged[-1].tag == node.tag == TEXT_TAG:
            merged[-1].blocks += node.blocks
            merged[-1].chars += node.chars
            merged[-1].link_chars += node.link_chars
        else:
            merged.append(node)
    return merged
