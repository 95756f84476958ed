"""Parse HTML pages into array-backed trees of elements and text runs."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from sitetally.llm.buffers import offsets_to_row_indices

# Bit flags for the node semantics defined by web standards.
TRAIT_FLAGS = [1 << bit for bit in range(15)]
TEXT, INLINE, CODE, PARAGRAPH, HEADING, TITLE, ITEM, FIGURE = TRAIT_FLAGS[:8]
SECTION, ARTICLE, MAIN, HEADER, ASIDE, FORM, PAGE = TRAIT_FLAGS[8:]


def _build_trait_lookup(names_by_trait: dict[int, str]) -> dict[str, int]:
    return {
        name: trait for trait, names in names_by_trait.items() for name in names.split()
    }


BLOCK_TAGS = _build_trait_lookup(
    {
        0: "address center details div dl fieldset hgroup ol tbody tfoot thead tr ul",
        PARAGRAPH: "blockquote caption figcaption legend p summary",
        PARAGRAPH | CODE: "pre",
        HEADING: "h2 h3 h4 h5 h6",
        TITLE: "h1",
        ITEM: "dd dt li td th",
        FIGURE: "figure table",
        SECTION: "section",
        ARTICLE: "article",
        MAIN: "main",
        HEADER: "header",
        ASIDE: "aside dialog footer menu nav",
        FORM: "form",
        PAGE: "body html",
    }
)
# Values of the role and itemprop attributes that are equivalent to one of the tags above.
ROLES = _build_trait_lookup(
    {
        ARTICLE: "article articleBody",
        MAIN: "main",
        HEADER: "banner",
        ASIDE: "alertdialog complementary contentinfo dialog menu navigation",
        FORM: "form search",
    }
)
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")


class ElementLabel(NamedTuple):
    """An element's tag and its naming attributes, as (name, value) pairs."""

    tag: str = ""
    names: tuple[tuple[str, str], ...] = ()


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the state that its children inherit."""

    tag: str
    node: int
    block_at: int = 0
    in_link: bool = False
    unseen: bool = False


class Forest(HTMLParser):
    """The DOM nodes of a batch of pages in document order, so each subtree is a contiguous range.

    Inline elements become nodes only if they have a naming attribute. ``runs`` holds the node,
    block number and text of every visible text run, and ``label`` is each node's index into the
    distinct ``labels``.
    """

    def __init__(self, pages: Iterable[bytes]) -> None:
        super().__init__()
        self.runs: list[tuple[int, int, str]] = []
        self.labels: dict[ElementLabel, int] = {ElementLabel(): 0}
        self._nodes: list[tuple[int, ...]] = []
        self._ends: list[int] = []
        self._pending: list[str] = []
        self._block = 0
        roots = [self._parse(html.decode(errors="replace")) for html in pages]
        self.bounds = np.array([*roots, len(self._nodes)])
        self.nodes, self.end = np.arange(len(self._nodes)), np.array(self._ends)
        self.page = offsets_to_row_indices(self.bounds)
        self.root = self.bounds[self.page]
        columns = np.array(self._nodes).T.copy()
        (
            self.parent,
            self.traits,
            self.inherited,
            self.label,
            self.chars,
            self.link_chars,
        ) = columns

    def has(self, traits: int) -> np.ndarray:
        return self.traits & traits > 0

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1].astype(np.int64))

    def least_above(self, values: np.ndarray) -> np.ndarray:
        """Return the argmin of ``values`` over each node and its ancestors (nearest on ties)."""
        min_nodes, ancestors = self.nodes, self.parent
        while True:
            min_nodes = np.where(
                values[min_nodes[ancestors]] < values[min_nodes],
                min_nodes[ancestors],
                min_nodes,
            )
            if (ancestors == self.root).all():
                return min_nodes
            ancestors = ancestors[ancestors]

    def greatest_in_page(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page (last node on ties)."""
        is_max = values == np.maximum.reduceat(values, self.bounds[:-1])[self.page]
        return np.maximum.reduceat(self.nodes * is_max, self.bounds[:-1])[self.page]

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Return whether each ``inner`` node equals or descends from its ``outer`` node."""
        return (outer <= inner) & (inner < self.end[outer])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_run(ends_block=True)
            return
        naming_attrs, traits, is_hidden = (
            _parse_attributes(attrs) if attrs else ((), 0, False)
        )
        if is_block := tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                block_tag := self._open[self._open[-1].block_at].tag
            ) == "p" or block_tag in tags_to_close:
                self.handle_endtag(block_tag)
        parent = self._open[-1]
        node = parent.node
        is_hidden = is_hidden or parent.unseen or tag in NON_CONTENT_TAGS
        if not is_hidden and (is_block or naming_attrs):
            self._end_run(is_block)
            label = self.labels.setdefault(
                ElementLabel(tag, naming_attrs), len(self.labels)
            )
            node = self._add_node(node, traits | BLOCK_TAGS.get(tag, INLINE), label)
        block_depth = (
            len(self._open) if is_block or tag in NON_CONTENT_TAGS else parent.block_at
        )
        self._open.append(
            _OpenElement(
                tag, node, block_depth, parent.in_link or tag == "a", is_hidden
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag] or tag in ("body", "html"):
            return
        # An inline end tag does not close a block that was opened inside the inline element.
        stop_depth = (
            0
            if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS
            else self._open[-1].block_at
        )
        for depth in range(len(self._open) - 1, stop_depth, -1):
            if self._open[depth].tag == tag:
                return self._close_from(depth)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.unseen:
            self._pending.append(data)
            if parent.in_link:
                self._pending_links += len(data)

    def _parse(self, html: str) -> int:
        root = len(self._nodes)
        self._nodes.append((root, PAGE, 0, 0, 0, 0))
        self._ends.append(root)
        self._open, self._open_tags, self._pending_links = (
            [_OpenElement("", root)],
            Counter(),
            0,
        )
        self.reset()
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        # Any buffered input is either text or a truncated tag or comment. Only flush text.
        if not UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._close_from(1)
        self._end_run(ends_block=True)
        self._ends[root] = len(self._nodes)
        return root

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node = self._open[-1][:2]
            if node != self._open[-2].node:
                self._end_run(tag in BLOCK_TAGS)
                self._ends[node] = len(self._nodes)
            self._open_tags[tag] -= 1
            self._open.pop()

    def _end_run(self, ends_block: bool) -> None:
        if self._pending:
            text = "".join(self._pending)
            if chars := len(text.strip()):
                node = self._add_node(
                    self._open[-1].node, TEXT, 0, chars, self._pending_links
                )
                self.runs.append((node, self._block, text))
            if chars or ends_block:
                self._pending, self._pending_links = [], 0
        self._block += ends_block

    def _add_node(
        self, parent: int, traits: int, label: int, chars: int = 0, link_chars: int = 0
    ) -> int:
        inherited = self._nodes[parent][2] | traits
        self._nodes.append(
            (parent, traits, inherited, label, chars, min(chars, link_chars))
        )
        self._ends.append(len(self._nodes))
        return len(self._nodes) - 1


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[tuple, int, bool]:
    """Return an element's naming attributes, the traits they imply, and whether it is hidden."""
    naming_attrs, traits, is_hidden = [], 0, False
    for name, value in attributes:
        if name in NAMING_ATTRIBUTES and value:
            naming_attrs.append((name, value))
            if name in ("role", "itemprop"):
                traits |= ROLES.get(value, 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in str(value).replace(" ", "")
        ):
            is_hidden = True
    return tuple(naming_attrs), traits, is_hidden
