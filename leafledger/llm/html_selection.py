"""Select a page's main content blocks, given which blocks are repeated on other pages.

Repeated blocks are dropped and unique blocks are kept. That rule alone misclassifies two cases, so
markup is also used. Articles quote each other, so a repeated block within a page's unique text is
kept unless it is a site-wide notice. Ads and comments may be unique, so blocks marked up as
non-content are dropped regardless.
"""

from collections import Counter

from leafledger.llm.html_blocks import Block

# Sharing levels: how widely a block is repeated across other pages.
UNIQUE, REPEATED, SITE_WIDE = range(3)

# Link density above which a block outside an article is treated as a menu.
_MENU_THRESHOLD = 0.7
# A suspected non-content element is confirmed if at least this fraction is linked or repeated text.
_NON_CONTENT_THRESHOLD = 0.7


def select_main_blocks(
    blocks: list[Block], sharing: list[int] | None = None
) -> list[int]:
    """Return the indices of the blocks to keep. Without ``sharing``, all blocks count as unique."""
    sharing = sharing or [UNIQUE] * len(blocks)
    indices = [i for i, block in enumerate(blocks) if not _is_non_content(block)]
    indices = _filter_to_main_regions(blocks, sharing, indices)
    indices = _drop_confirmed_non_content(blocks, sharing, indices)
    return _drop_boilerplate(blocks, sharing, indices)


def _is_non_content(block: Block) -> bool:
    is_menu = (
        block.linked > _MENU_THRESHOLD * len(block.text)
        and not block.in_article
        and block.heading != 1
    )
    return block.is_furniture or is_menu


def _filter_to_main_regions(
    blocks: list[Block], sharing: list[int], indices: list[int]
) -> list[int]:
    """Prefer articles, then ``main``, then the rest. An h1 distinguishes articles from teasers."""
    unique_chars: Counter[int] = Counter()
    article_regions, title_regions = {}, {}
    for i in indices:
        block = blocks[i]
        unique_chars[block.region] += len(block.text) * (sharing[i] == UNIQUE)
        if block.in_article:
            article_regions[block.region] = True
        if block.heading == 1:
            title_regions[block.region] = True
    selected = (
        [*article_regions] or [region for region in unique_chars if region] or [0]
    )
    if title_regions:
        selected = [
            max([*selected, *title_regions], key=unique_chars.get),
            *filter(None, title_regions),
        ]
    regions = set(selected)
    return [i for i in indices if blocks[i].region in regions]


def _drop_confirmed_non_content(
    blocks: list[Block], sharing: list[int], indices: list[int]
) -> list[int]:
    """Drop suspected non-content elements that consist mostly of links or repeated text."""
    scores: Counter[int] = Counter()
    for i in indices:
        if (block := blocks[i]).suspect:
            non_content_chars = (
                block.linked if sharing[i] == UNIQUE else len(block.text)
            )
            scores[block.suspect] += non_content_chars - _NON_CONTENT_THRESHOLD * len(
                block.text
            )
    title_elements = {blocks[i].suspect for i in indices if blocks[i].heading == 1}
    confirmed = {
        element_id for element_id, score in scores.items() if score >= 0
    } - title_elements
    return [i for i in indices if blocks[i].suspect not in confirmed] or indices


def _drop_boilerplate(
    blocks: list[Block], sharing: list[int], indices: list[int]
) -> list[int]:
    content_indices = [i for i in indices if sharing[i] == UNIQUE]
    if not content_indices:
        # Fall back to the longest repeated block so an excerpt of another page still yields text.
        repeated_indices = [i for i in indices if sharing[i] == REPEATED]
        content_indices = sorted(repeated_indices, key=lambda i: len(blocks[i].text))[
            -1:
        ]
    containers = {blocks[i].container for i in content_indices}
    first_by_path = {blocks[i].path: i for i in reversed(content_indices)}
    last_by_path = {blocks[i].path: i for i in content_indices}

    def should_keep(i: int) -> bool:
        block = blocks[i]
        is_between = (
            first_by_path.get(block.path, i) < i < last_by_path.get(block.path, i)
        )
        is_embedded = block.in_article or block.container in containers or is_between
        if sharing[i] != SITE_WIDE:
            return is_embedded or block.heading == 1
        is_heading = block.heading == 1 or (
            block.heading > 0 and bool(content_indices) and i < content_indices[-1]
        )
        return is_embedded and is_heading

    return list(filter(should_keep, indices))
