"""Find passages duplicated across pages using a suffix array over their concatenated tokens."""

from typing import NamedTuple

import numpy as np

from leafledger.llm.batches import mark_run_starts


class Repeats(NamedTuple):
    """The first occurrence (``start``, ``end``) and page count (``pages``) of each passage."""

    start: np.ndarray
    end: np.ndarray
    pages: np.ndarray


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, comparing at most ``depth`` tokens per suffix.

    The first pass sorts on as many tokens as fit in an int64. Later passes sort only the suffixes
    that are still tied (Larsson and Sadakane, 2007). Remaining ties are broken by start offset.
    """
    size = len(tokens)
    bits = int(tokens.max(initial=0) + 1).bit_length()
    prefix_len = min(depth, 63 // bits)
    padded = np.append(tokens + 1, np.zeros(depth, tokens.dtype))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys <<= bits
        keys |= padded[step : size + step]
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + depth, np.int64)
    while True:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_start = mark_run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_start) + 1
        tied = tied[~(is_start & np.roll(is_start, -1))]
        if len(tied) == 0:
            return order
        step = min(prefix_len, depth - prefix_len)
        suffixes = order[tied]
        keys = ranks[suffixes] * (size + 1) + (
            ranks[suffixes + step] if step else suffixes
        )
        prefix_len += step


def build_lcp_array(tokens: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``depth``."""
    padded = np.append(tokens, -1 - np.arange(depth))
    lcp = np.zeros(len(order), np.int32)
    matching = np.arange(1, len(order))
    for step in range(depth):
        matching = matching[
            padded[order[matching] + step] == padded[order[matching - 1] + step]
        ]
        lcp[matching] += 1
    return lcp


def find_maximal_repeats(
    tokens: np.ndarray, offsets: np.ndarray, min_len: int, min_pages: int
) -> Repeats:
    """Find maximal passages of at least ``min_len`` tokens shared by at least ``min_pages`` pages.

    ``offsets`` holds the start of each page and the end of the last; passages never cross a page
    boundary. Each LCP interval holds all occurrences of one substring of ``min_len`` tokens. It is
    extended while all occurrences have the same continuation and the next substring occurs nowhere
    else. Each such substring therefore belongs to exactly one passage and has the same page count.
    """
    page_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    order = build_suffix_array(tokens, min_len)
    order = order[order + min_len <= offsets[1:][page_ids[order]]]
    is_start = build_lcp_array(tokens, order, min_len) < min_len
    interval_ids = np.cumsum(is_start) - 1
    num_pages = np.bincount(interval_ids[is_start | mark_run_starts(page_ids[order])])
    is_shared = num_pages[interval_ids] >= min_pages
    order = order[is_shared]
    is_start = is_start[is_shared]
    num_pages = num_pages[num_pages >= min_pages]

    interval_starts = np.flatnonzero(is_start)
    sizes = np.diff(interval_starts, append=len(order))
    interval_at = np.full(len(tokens) + 1, -1)
    interval_at[order] = np.cumsum(is_start) - 1
    next_ids = np.where(
        order + min_len < offsets[1:][page_ids[order]], interval_at[order + 1], -1
    )
    successors = np.minimum.reduceat(next_ids, interval_starts)
    can_extend = (successors >= 0) & (
        successors == np.maximum.reduceat(next_ids, interval_starts)
    )
    can_extend &= sizes[successors] == sizes

    text_order = np.argsort(order[interval_starts])
    starts = order[interval_starts][text_order]
    is_last = ~can_extend[text_order]
    is_first = np.roll(is_last, 1)
    return Repeats(
        starts[is_first], starts[is_last] + min_len, num_pages[text_order][is_first]
    )
