"""Wrapper induction: separate constant from varying content in pages that share a template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256

from xxhash import xxh3_64_intdigest

from fleetgauge.llm.html_matching import NAMES_WEIGHT, Matching, simple_tree_matching
from fleetgauge.llm.html_tree import (
    LAYOUT_TAGS,
    TEXT_TAG,
    Node,
    shape_of,
    build_tree_from_shape,
)

# A text block is constant if it appears in its slot on at least this fraction of the pages that
# fill the slot, and on a minimum number of pages. The minimum is higher inside an <article>,
# because a few articles may legitimately share a paragraph.
CONSTANT_TEXT_THRESHOLD = 0.8
MIN_PAGES, _MIN_PAGES_IN_ARTICLE = 3, 8
_MENU_LINK_DENSITY = 0.8
# The article search descends into a child with more than _DOMINANT_SHARE of the varying text,
# unless sibling text runs account for more than _STRAY_SHARE of it.
_DOMINANT_SHARE, _STRAY_SHARE = 0.5, 0.1


@dataclass(eq=False)
class Slot(Node):
    """A template node, filled by ``pages`` distinct pages with ``run_chars`` characters in total.

    ``texts`` maps the hash of each block in the slot to its page count and total characters.
    """

    pages: int = 0
    run_chars: int = 0
    texts: dict[int, tuple[int, int]] = field(default_factory=dict)
    constants: set[int] = field(default_factory=set)
    varying_chars: int = 0
    longest_run: int = 0


@dataclass(frozen=True)
class TemplateStats:
    """A template shape and its (slot number, block hash, page count, character count) rows.

    A row with a null hash holds the slot's totals. Blocks too rare to be constant may be omitted.
    """

    template: str
    counts: Sequence[tuple[int, int | None, int, int]]


def merge_shapes(shapes: Iterable[str]) -> str:
    """Merge page or template shapes into a single template shape that covers all of them."""
    root = Node("html")
    for shape in sorted(set(shapes)):
        tree = build_tree_from_shape(shape, Node)
        _merge_into_slot(root, tree, simple_tree_matching(root, tree)[1])
    return shape_of(root)


@lru_cache(maxsize=256)
def slot_numbers(template: str, shape: str) -> list[int]:
    """Return the slot number for each node of ``shape``, which ``template`` must cover.

    Nodes and slots are both numbered in document order.
    """
    root = build_tree_from_shape(template, Node)
    tree = build_tree_from_shape(shape, Node)
    index_by_slot = {slot: index for index, slot in enumerate(root.walk())}

    def assign_slots(slot: Node, matching: Matching, node: Node) -> Iterator[int]:
        yield index_by_slot[slot]
        for child in node.children:
            yield from assign_slots(*matching[child], child)

    # Weight an extra matched pair above all name matches combined, so every node gets a slot.
    pair_weight = NAMES_WEIGHT * sum(1 for _ in tree.walk())
    return list(
        assign_slots(root, simple_tree_matching(root, tree, pair_weight)[1], tree)
    )


def text_digest(page: Node) -> bytes:
    """Hash a page's text blocks, for deduplicating pages with identical text."""
    blocks = (block for node in page.walk() for block in node.blocks)
    return sha256("\n".join(blocks).encode()).digest()


def tallies(page: Node) -> list[tuple[int, int | None, int]]:
    """Return a page's (node number, block hash, characters) rows for :class:`TemplateStats`."""
    rows = []
    for node_index, node in enumerate(page.walk()):
        if node.tag == TEXT_TAG:
            chars_by_hash = (
                {} if _is_menu(node) else {_hash(b): len(b) for b in node.blocks}
            )
            rows.append((node_index, None, sum(chars_by_hash.values())))
            rows += [(node_index, *entry) for entry in chars_by_hash.items()]
    return rows


class Wrapper:
    """An article extractor induced from ``pages``, or from precomputed statistics in ``census``."""

    def __init__(
        self, pages: Sequence[Node] = (), census: TemplateStats | None = None
    ) -> None:
        census = census or _compute_template_stats(pages)
        self._template = census.template
        self._numbered = list(build_tree_from_shape(census.template, Slot).walk())
        self._slots: dict[Node, Slot] = {}
        for slot_index, block_hash, page_count, chars in census.counts:
            slot = self._numbered[slot_index]
            if block_hash is None:
                slot.pages, slot.run_chars = page_count, chars
            else:
                slot.texts[block_hash] = page_count, chars
        _mark_constant_texts(self._numbered[0], MIN_PAGES)

    def extract(self, page: Node) -> list[str]:
        """Return the article's text blocks from one of the pages used to induce the wrapper."""
        slot_indices = slot_numbers(self._template, shape_of(page))
        self._slots = {
            node: self._numbered[i] for node, i in zip(page.walk(), slot_indices)
        }
        region = page
        while child := self._main_child(region):
            region = child
        blocks = list(self._varying_blocks(region))
        return (
            blocks
            if region.has_headline
            else self._headline_before(region, page) + blocks
        )

    def _main_child(self, node: Node) -> Node | None:
        """Return the child that contains the whole article, or ``None`` if there is none.

        Comments can be longer than the article in total, but consist of many short runs. A child
        with both the headline and the longest varying run therefore takes precedence over the
        child with the most text.
        """
        if node.tag == "article" or not node.children:
            return None
        anchored = [child for child in node.children if child.is_anchored]
        if len(anchored) == 1:
            return anchored[0]
        sizes = {child: self._slots[child].varying_chars for child in node.children}
        total = sum(sizes.values())
        if (
            sum(size for child, size in sizes.items() if child.tag == TEXT_TAG)
            > _STRAY_SHARE * total
        ):
            return None
        main = max(node.children, key=lambda child: self._slots[child].longest_run)
        if not (main.has_headline and sizes[main]):
            main = max(sizes, key=sizes.get)
            if sizes[main] <= _DOMINANT_SHARE * total:
                return None
        return (
            main
            if main.tag in LAYOUT_TAGS and not _is_repeated_section(main, node)
            else None
        )

    def _varying_blocks(self, node: Node) -> Iterator[str]:
        constant_hashes = self._slots[node].constants
        yield from (
            block for block in node.blocks if _hash(block) not in constant_hashes
        )
        for child in node.children:
            if (
                child.tag in (TEXT_TAG, "td", "th", "tr")
                or child.has_headline
                or not _is_menu(child)
            ):
                yield from self._varying_blocks(child)

    def _headline_before(self, region: Node, page: Node) -> list[str]:
        headline = []
        for node in page.walk():
            if node is region:
                break
            if node.tag == "h1":
                headline = list(self._varying_blocks(node)) or headline
        return headline


def _merge_into_slot(slot: Node, node: Node, matching: Matching) -> None:
    """Merge a node into its slot, inserting unmatched children as optional slots."""
    position = 0
    for child in node.children:
        if child in matching:
            child_slot, child_matching = matching[child]
            _merge_into_slot(child_slot, child, child_matching)
            position = slot.children.index(child_slot, position)
        else:
            slot.children.insert(position, child)
        position += 1


def _compute_template_stats(pages: Sequence[Node]) -> TemplateStats:
    template = merge_shapes(map(shape_of, pages))
    distinct_pages = {
        text_digest(page): page for page in sorted(pages, key=shape_of, reverse=True)
    }
    counts, sizes = Counter(), Counter()
    for page in distinct_pages.values():
        slot_indices = slot_numbers(template, shape_of(page))
        for node_index, block_hash, chars in tallies(page):
            counts[slot_indices[node_index], block_hash] += 1
            sizes[slot_indices[node_index], block_hash] += chars
    return TemplateStats(
        template, [(*key, count, sizes[key]) for key, count in counts.items()]
    )


def _hash(block: str) -> int:
    return xxh3_64_intdigest(block.encode()) - 2**63


def _is_menu(node: Node) -> bool:
    return node.link_chars > _MENU_LINK_DENSITY * node.chars


def _is_repeated_section(child: Node, parent: Node) -> bool:
    """Return whether ``child`` is one of several sections or paragraphs with the same markup."""
    n_matches = sum(
        (c.tag, c.names) == (child.tag, child.names) for c in parent.children
    )
    is_paragraph = sum(len(node.blocks) for node in child.walk()) == 1
    return n_matches > 1 and bool(
        child.names or child.tag in ("section", "article") or is_paragraph
    )


def _mark_constant_texts(slot: Slot, min_pages: float) -> None:
    """Mark the constant text blocks in a slot's subtree and count the varying characters."""
    if slot.tag == "article":
        min_pages = max(min_pages, _MIN_PAGES_IN_ARTICLE)
    threshold = max(min_pages, CONSTANT_TEXT_THRESHOLD * slot.pages)
    slot.constants = {
        block_hash
        for block_hash, (pages, _) in slot.texts.items()
        if pages >= threshold
    }
    slot.chars = slot.run_chars
    slot.varying_chars = slot.chars - sum(
        slot.texts[block_hash][1] for block_hash in slot.constants
    )
    slot.longest_run = slot.varying_chars
    for child in slot.children:
        _mark_constant_texts(child, min_pages)
        slot.longest_run = max(slot.longest_run, child.longest_run)
        slot.chars += child.chars
        slot.varying_chars += child.varying_chars
    if slot.tag == "article" and 2 * slot.varying_chars < slot.chars:
        # The pages are near-duplicates of one article, so treat their shared text as content.
        _mark_constant_texts(slot, float("inf"))
