"""Parse an HTML page into text blocks annotated with structural metadata."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from leafledger.llm.html_names import (
    BLOCK_TAGS,
    NON_CONTENT_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    SKIPPED_TAGS,
    VOID_TAGS,
    Tag,
    parse_tag,
)

# Matches comments, raw text elements, tags and other markup. Unclosed markup runs to end of input.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s>]) .*? (?:</\1\s*>|\Z)
           | (/?[a-z] (?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})


class Block(NamedTuple):
    """A block of ``text`` and the block-level ``tags`` preceding it. Element IDs are per page.

    ``region`` is the ID of the enclosing ``article`` or ``main`` element, and ``container`` that of
    the nearest layout element; 0 means none. Blocks with the same ancestor tags share a ``path``.
    ``suspect`` is the nearest element whose class, id or role suggests it is non-content.
    """

    tags: str
    text: str
    linked: int
    heading: int
    path: int
    container: int
    region: int
    in_article: bool
    suspect: int
    is_furniture: bool = False


@dataclass(slots=True)
class _Element:
    """Parser state for an element spanning the block indices [``first``, ``stop``)."""

    name: str = ""
    first: int = 0
    heading: int = 0
    path: int = 0
    container: int = 0
    region: int = 0
    article: "_Element | None" = None
    suspect: int = 0
    is_unread: bool = False
    stop: int = 0


def parse_blocks(html: str, tag_cache: dict[str, Tag] | None = None) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Malformed markup is handled roughly as a browser would handle it. Pass the same ``tag_cache``
    for multiple pages to reuse parsed tags.
    """
    tag_cache = {} if tag_cache is None else tag_cache
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    for markup, text in zip([None, *parts[2::3]], parts[::3]):
        if markup:
            tag = tag_cache.get(markup) or tag_cache.setdefault(
                markup, parse_tag(markup)
            )
            (parser.end if tag.is_end else parser.start)(tag)
        if text:
            parser.read(text)
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: dict[str, int] = defaultdict(int)
        self._paths: dict[tuple[int, str], int] = {}
        self._named: list[_Element] = []
        self._mains: list[_Element] = []
        self._tags: list[str] = []
        self._pieces: list[str] = []
        self._linked = self._count = 0

    def start(self, tag: Tag) -> None:
        if tag.name in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag.name)
            self._tags.append(f"<{tag.name}>")
        elif tag.name == "br":
            self._pieces.append(" ")
        if tag.name not in VOID_TAGS:
            self._open.append(self._enter(self._open[-1], tag))
            self._depths[tag.name] += 1

    def end(self, tag: Tag) -> None:
        if tag.name in BLOCK_TAGS:
            self._end_block()
            self._tags.append(f"</{tag.name}>")
        elif tag.name == "br":
            self._pieces.append(" ")
        elif tag.name not in SKIPPED_TAGS and self._open[-1].name in BLOCK_TAGS:
            return
        if self._depths[tag.name]:
            self._close(tag.name)

    def read(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(text := unescape(text))
            self._linked += len(text.strip()) if self._depths["a"] else 0

    def finish(self) -> list[Block]:
        self._end_block()
        self._close("")
        blocks = self._blocks
        known_non_content = [
            element for element in self._named if element.name in NON_CONTENT_TAGS
        ]
        stats = _TextStats(
            blocks, _mark_blocks_inside(known_non_content, len(blocks)), self._mains
        )
        non_content = [
            element for element in self._named if not stats.is_wrapped_by(element)
        ]
        flags = _mark_blocks_inside(non_content, len(blocks))
        return [
            Block(*block[:-1], True) if flag else block
            for block, flag in zip(blocks, flags)
        ]

    def _enter(self, parent: _Element, tag: Tag) -> _Element:
        """Build a new element's state from its parent's state and its own tag."""
        name, first_block = tag.name, len(self._blocks)
        inherited = (
            parent.heading,
            parent.path,
            parent.container,
            parent.region,
            parent.article,
        )
        element = _Element(name, first_block, *inherited, parent.suspect)
        element.is_unread = parent.is_unread or tag.is_hidden or name in SKIPPED_TAGS
        # Ignore non-content markers in code: syntax highlighters use classes such as "comment".
        is_non_content = tag.names_furniture and not (
            self._depths["pre"] or self._depths["code"]
        )
        if name not in BLOCK_TAGS:
            element.is_unread |= is_non_content
            return element

        self._count += 1
        element.path = self._paths.setdefault((parent.path, name), self._count)
        if name in HEADING_TAGS:
            element.heading = int(name[1])
        elif name not in PROSE_TAGS:
            element.container = self._count
        # A nested article that follows text in its parent article is treated as a user comment.
        # Headers inside an article are kept because they contain its title.
        is_comment = (
            name == "article" and parent.article and parent.article.first < first_block
        )
        if tag.is_main:
            element.region, element.article, element.suspect = self._count, None, 0
            self._mains.append(element)
        elif is_non_content or is_comment or (tag.is_header and not parent.region):
            self._named.append(element)
        elif name == "article":
            element.region, element.article, element.suspect = self._count, element, 0
        elif tag.hints:
            element.suspect = self._count
        return element

    def _close(self, name: str) -> None:
        while True:
            element = self._open.pop()
            element.stop = len(self._blocks)
            self._depths[element.name] -= 1
            if element.name == name:
                return

    def _close_implied(self, name: str) -> None:
        if self._depths["p"] and self._open[-1].name not in SKIPPED_TAGS:
            self._close("p")
        while name in _CLOSED_BY.get(self._open[-1].name, ()):
            self._close(self._open[-1].name)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := _normalize_whitespace("".join(self._pieces)):
            parent = self._open[-1]
            context = (
                parent.path,
                parent.container,
                parent.region,
                parent.article is not None,
            )
            content = " ".join(self._tags), text, self._linked, parent.heading
            self._blocks.append(Block(*content, *context, parent.suspect))
            self._tags = []
        self._pieces, self._linked = [], 0


class _TextStats:
    """Prefix sums of a page's non-link text length and h1 count, excluding known non-content."""

    def __init__(
        self,
        blocks: list[Block],
        is_non_content: list[bool],
        main_elements: list[_Element],
    ):
        self._mains = main_elements[:1]
        masked = [(block, not flag) for block, flag in zip(blocks, is_non_content)]
        self._sizes = [
            0,
            *accumulate((len(b.text) - b.linked) * include for b, include in masked),
        ]
        self._titles = [
            0,
            *accumulate((b.heading == 1) * include for b, include in masked),
        ]

    def is_wrapped_by(self, element: _Element) -> bool:
        """Return whether the element wraps the page's main content.

        Some sites wrap the whole page in a form, or in an element named after its sidebar.
        """
        start, stop = element.first, element.stop
        size = self._sizes[stop] - self._sizes[start]
        if any(start <= main.first < main.stop <= stop for main in self._mains):
            return not element.region
        if element.article or 2 * size <= self._sizes[-1]:
            return False
        has_title = (
            self._titles[stop] > self._titles[start] and element.name != "header"
        )
        return has_title or element.name == "form" or size == self._sizes[-1]


def _normalize_whitespace(text: str) -> str:
    """Collapse whitespace. Most texts skip the split, as space is the only printable whitespace."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _mark_blocks_inside(elements: list[_Element], num_blocks: int) -> list[bool]:
    """Return a mask of the blocks that are inside any of the elements."""
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas)]
